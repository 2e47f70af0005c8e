"""Read enrollment workbooks as raw records. Files are decoded in parallel without shuffling their contents."""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.functions.parsing import nullify_missing_markers
from termwise.operators.frames import union_all
from termwise.records import RAW_FIELDS, RAW_TEXT_SCHEMA
from termwise.sources import xlsx
from termwise.sources.folders import PATH, Folder
from termwise.sources.storage import materialize

cloudpickle.register_pickle_by_value(xlsx)


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Decoded output: ``records`` (libro_id, sheet_row, 24 string columns) and ``files`` (libro_id, path, problem)."""

    records: DataFrame
    files: DataFrame

    @property
    def unreadable(self) -> DataFrame:
        return self.files.filter("problem IS NOT NULL")


def decode_workbooks(files_df: DataFrame, key_col: str, content_col: str) -> DataFrame:
    """Decode each file's first sheet into ``key_col``, ``problem``, ``sheet_row`` and the raw fields as strings.

    Each file also produces a status row with a null ``sheet_row``, whose ``problem`` is null if the file is readable.
    """
    schema = f"{key_col} {dict(files_df.dtypes)[key_col]}, problem string, sheet_row int, {RAW_TEXT_SCHEMA}"
    decoded_df = files_df.select(key_col, content_col).mapInArrow(
        partial(xlsx.decode_batches, fields=RAW_FIELDS), schema
    )
    return decoded_df.withColumns(
        {name: nullify_missing_markers(name) for name in RAW_FIELDS}
    )


def read_workbooks(
    spark: SparkSession, path: str, numbered: bool = False
) -> DecodedWorkbooks:
    """Decode every file under ``path`` once. Unreadable and skipped files are reported without failing the read."""
    folder = Folder(spark, spark.read.format("binaryFile"), path, numbered)
    decoded_df = materialize(
        decode_workbooks(folder.read("content"), PATH, "content"), "workbooks"
    )
    status_df = decoded_df.filter("sheet_row IS NULL").selectExpr(
        PATH, "problem", "true AS scanned"
    )
    files_df = folder.with_ids(
        folder.listing().join(status_df, PATH, "left"), "libro_id"
    )
    error_message = F.expr("if(scanned, problem, 'The file is empty') AS problem")
    records_df = decoded_df.filter("sheet_row IS NOT NULL")
    return DecodedWorkbooks(
        folder.with_ids(records_df, "libro_id").select(
            "libro_id", "sheet_row", *RAW_FIELDS
        ),
        union_all([files_df.select("libro_id", PATH, error_message), folder.skipped()]),
    )
