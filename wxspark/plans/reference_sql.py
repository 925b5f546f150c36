"""Reference SQL texts that state what some reports return.

Each ``.sql`` file sits beside the operator module it checks and runs on DuckDB
over the package's tables registered as views under their own names.  Tests
compare the Spark reports with these statements.
"""

from __future__ import annotations

from importlib import resources


def load(module: str, name: str) -> str:
    """Text of ``<name>.sql`` in package ``wxspark.<module>``."""
    return resources.files(f"wxspark.{module}").joinpath(f"{name}.sql").read_text()
