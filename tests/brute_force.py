"""Brute-force reference implementations of computations that have no SQL definition."""

import csv
import heapq
import io
import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from tests.building import read_rows
from trackside.functions.missing import MISSING_TOKENS
from trackside.sources.deliveries import DATASETS


@dataclass
class ParsedCsvFile:
    """A landed file parsed with Python's built-in CSV reader."""

    row: dict
    header: list[str]
    lines: list[list[str]]

    @property
    def absent(self) -> list[str]:
        required = DATASETS[self.row["dataset"]].required if self.header else []
        return [name for name in required if name not in self.header]

    @property
    def verdict(self) -> str:
        if self.row["dataset"] not in DATASETS:
            return "unknown_dataset"
        return "missing_columns" if self.absent else "ok" if self.header else "empty"

    def accepted(self) -> list[tuple[int, dict]]:
        """Return each valid record's number and its non-missing values, keyed by header."""
        return [
            (
                record_no,
                {
                    h: text
                    for h, text in zip(self.header, line)
                    if text not in MISSING_TOKENS
                },
            )
            for record_no, line in enumerate(self.lines, start=1)
            if self.verdict == "ok" and len(line) <= len(self.header)
        ]


def deliveries(data_dir: str, dataset: str | None = None) -> list[ParsedCsvFile]:
    parsed_files = []
    for row in sorted(
        read_rows(data_dir, "landed_files"), key=lambda row: row["file_id"]
    ):
        lines = []
        if layout := DATASETS.get(row["dataset"]):
            text = io.StringIO(
                row["body"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
            )
            lines = [
                line for line in csv.reader(text, delimiter=layout.separator) if line
            ]
        if dataset in (None, row["dataset"]):
            parsed_files.append(
                ParsedCsvFile(row, lines[0] if lines else [], lines[1:])
            )
    return parsed_files


def read_landed_records(data_dir: str, dataset: str) -> list[dict]:
    """Return a dataset's valid records in order, with string values keyed by column name."""
    column_mapping = DATASETS[dataset].columns
    return [
        {
            "file_id": file.row["file_id"],
            "landed_at": file.row["landed_at"],
            "record_no": record_no,
        }
        | {name: values.get(header) for header, name in column_mapping.items()}
        for file in deliveries(data_dir, dataset)
        for record_no, values in file.accepted()
    ]


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def dijkstra(lengths: dict[tuple, int], origin) -> dict:
    """Return each node's shortest distance and hop count, or ``(None, None)`` if unreachable."""
    adjacency = defaultdict(list)
    for (src, dst), length in lengths.items():
        adjacency[src].append((dst, length))
    shortest, queue = {}, [(0, 0, origin)]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = (distance, hops)
            for dst, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, hops + 1, dst))
    return {node: shortest.get(node, (None, None)) for edge in lengths for node in edge}


def page_rank(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    """Compute the exact PageRank fixed point by solving a dense linear system."""
    index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    n_nodes = len(index)
    transition = np.zeros((n_nodes, n_nodes))
    for (src, dst), weight in weights.items():
        transition[index[dst], index[src]] = weight
    transition[:, transition.sum(axis=0) == 0] = 1
    transition /= transition.sum(axis=0)
    ranks = np.linalg.solve(
        np.eye(n_nodes) - damping * transition,
        np.full(n_nodes, (1 - damping) / n_nodes),
    )
    return dict(zip(index, ranks, strict=True))


def great_circle_km(a: tuple, b: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )
