"""Read and write headerless two-column CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from strayscope.functions.expressions import quote
from strayscope.functions.parsing import parse_csv_fields, is_blank
from strayscope.sources.files import plan_file_layout


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the first two fields of every non-blank line as ``x_text`` and ``y_text``.

    No line is treated as a header or a comment. Missing or empty fields are null. A byte order mark
    (BOM) at the start of a file is treated as an encoding marker and stripped from the first line.
    """
    lines = spark.read.text(path).where(f"NOT {is_blank('value')}")
    return lines.select(parse_csv_fields("value").alias("fields")).select("fields.*")


def write_lines(lines: DataFrame, column: str, path: str) -> None:
    """Write a string column unchanged, one line per row, to a new directory. Nulls become empty lines.

    An empty line is inserted before any line that starts with U+FEFF, so that it is never read back as a BOM.
    """
    _, rows_per_file = plan_file_layout(lines)
    line = col(quote(column))
    bom_safe_line = when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(
        line
    )
    lines.select(bom_safe_line).write.option("maxRecordsPerFile", rows_per_file).text(
        path
    )
