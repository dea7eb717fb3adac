"""What the queries return, stated a second time in plain SQL for DuckDB.

Each statement is a file in a ``sql`` folder beside the code that it describes, and the tests
compare the two. A file names the others that it builds on in a line ``-- uses: a, b``.
"""

import re
from pathlib import Path


def load_sql_definitions(*further_roots: Path) -> dict[str, str]:
    """Each statement by name, self-contained over the input tables as views under their names."""
    roots = [Path(__file__).parent, *further_roots]
    files = sorted(file for root in roots for file in root.glob("**/sql/*.sql"))
    texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def parts(name: str) -> list[str]:
        line = re.search(r"^-- uses: (.+)$", texts[name], re.MULTILINE)
        used = line[1].split(", ") if line else []
        return [*(part for other in used for part in parts(other)), name]

    def statement(name: str) -> str:
        steps = ",\n".join(
            f"{part} AS (\n{texts[part]})" for part in dict.fromkeys(parts(name))
        )
        return f"WITH {steps}\nSELECT * FROM {name}"

    return {name: statement(name) for name in texts}
