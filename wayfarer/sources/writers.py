"""Sinks: headerless delimited text, Parquet, and replacing the output of an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    null_value: str = "",
    quote: bool = True,
    mode: str = "errorifexists",
    num_files: int | None = None,
) -> None:
    """Write rows as headerless delimited text in the DataFrame's column order.

    With ``quote`` (the default) a value holding the separator is quoted, so the
    file reads back into the same columns; NULL is written as ``null_value`` and
    an empty string as ``""``, so a reader given the same ``nullValue`` tells
    them apart. ``quote=False`` writes raw joined values, as loaders that split
    on every separator expect; NULL is then spelled ``null_value``.
    """
    out = df.coalesce(num_files) if num_files else df
    if quote:
        (
            out.write.mode(mode)
            .option("sep", sep)
            .option("header", "false")
            .option("nullValue", null_value)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )
        return
    text = F.array_join(F.array(*[F.col(c).cast("string") for c in out.columns]), sep, null_value)
    out.select(text.alias("value")).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", num_files: int | None = None) -> None:
    """Write a result table as Parquet; by default an existing path is an error."""
    out = df.coalesce(num_files) if num_files else df
    out.write.mode(mode).parquet(path)


def replace_output(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Replace the output of an earlier run at ``path`` (Parquet, or delimited text with ``fmt='text'``)."""
    if fmt == "parquet":
        write_parquet(df, path, mode="overwrite")
    elif fmt in ("text", "csv"):
        write_delimited(df, path, mode="overwrite", **options)
    else:
        raise ValueError(f"unknown output format: {fmt}")
