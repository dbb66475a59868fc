"""Running several SQL files in order in one session.

The files are concatenated into one Spark SQL script (``BEGIN ... END``),
so temporary views created by earlier files are visible to later ones, and
the result of the script's last query is returned as a DataFrame. Spark
parses and plans the SQL; nothing here inspects it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

STEP_FOLDER = Path(__file__).parent / "sql"


def read_steps(folder: Path | str) -> list[str]:
    """The ``.sql`` files of a folder, in file-name order."""
    return [p.read_text(encoding="utf-8") for p in sorted(Path(folder).glob("*.sql"))]


def run_steps(spark: SparkSession, steps: Sequence[str], views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Register ``views`` as temporary views, then run the steps as one
    script and return the final query's rows."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    body = "\n".join(step.strip() for step in steps)
    return spark.sql(f"BEGIN\n{body}\nEND")
