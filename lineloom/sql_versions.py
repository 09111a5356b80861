"""Reference queries in DuckDB SQL, used to verify job output.

Each query is stored next to its job's module in `sql/<job>.sql` and reads tables through views of the same name.
A `{{name}}` placeholder expands to another job's query or to a shared fragment in `sql/parts`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_job_sql() -> dict[str, str]:
    """Load the available reference queries, keyed by job name, with all placeholders expanded."""
    job_paths = {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}
    template_paths = job_paths | {
        path.stem: path for path in _PACKAGE_DIR.glob("*/sql/parts/*.sql")
    }

    def expand_template(name: str) -> str:
        template = template_paths[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand_template(match[1])})", template
        )

    return {name: expand_template(name) for name in job_paths}
