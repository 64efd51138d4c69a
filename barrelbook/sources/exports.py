"""CSV exports for consumers outside Spark."""

from pyspark.sql import DataFrame

from barrelbook.storage.staging import WriteMode, StagedFolder


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write RFC 4180 CSV files with a header to a new directory, preserving strings exactly.

    Sort order is preserved: the part files hold consecutive ranges in file name order.
    """
    df.write.csv(
        output_dir,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def replace_csv(df: DataFrame, output_dir: str) -> None:
    """Like :func:`write_csv`, but replace any existing export once the write completes."""
    target = StagedFolder(df.sparkSession, output_dir)
    target.recover()
    change = target.begin(WriteMode.REPLACE_ALL)
    write_csv(df, change.output)
    target.commit(change)
