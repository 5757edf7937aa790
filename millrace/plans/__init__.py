"""The batch jobs, one package per data domain.

Every job is a function of a session and an input path that returns a DataFrame. Jobs that also write tables,
models or reports take an ``output_dir``. A package lists its jobs in ``__all__``, and keeps under ``sql/``
a DuckDB statement of each result that SQL can express; the tests compare the two.
"""

import re
from importlib import import_module, resources
from types import ModuleType


def load_equivalent_sql(package: ModuleType, name: str) -> str:
    """The package's DuckDB statement called ``name``.

    A statement can use another as a subquery by writing ``${other}``, or ``${domain/other}`` across packages.
    """

    def subquery(placeholder: re.Match) -> str:
        domain, other = placeholder.groups()
        return f"({load_equivalent_sql(import_module(f'{__name__}.{domain}') if domain else package, other)})"

    text = (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(?:(\w+)/)?(\w+)\}", subquery, text)
