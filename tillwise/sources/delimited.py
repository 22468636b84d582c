"""Delimited text dialects that round-trip losslessly, and the input feeds that use them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, replace
from pyspark.sql.types import StructType

from tillwise.sources import schemas

# An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes them only
# when `nullValue` is non-empty, so the reader uses a sentinel that never occurs in the data.
NULL_MARKER = "\x00null\x00"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Octal escapes for embedded line breaks. The backslash is the escape character, so it is escaped first.
ESCAPES = (("\\", r"\134"), ("\n", r"\012"), ("\r", r"\015"))

# Gzip files are not splittable, so cap the number of rows per file.
COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_columns = {name: col(name) for name, dtype in df.dtypes if dtype == "string"}
    for old, new in replacements:
        string_columns = {
            name: replace(column, lit(old), lit(new))
            for name, column in string_columns.items()
        }
    return df.withColumns(string_columns)


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file.

    A `multiline` file may contain line breaks in quoted fields, so it is not splittable. Otherwise, line breaks
    are encoded with `ESCAPES`, so each line is one record and the file can be read in parallel.
    """

    sep: str = ","
    header: bool = True
    quote: str = '"'
    multiline: bool = True

    def _options(self) -> dict:
        return {
            "sep": self.sep,
            "header": self.header,
            "quote": self.quote,
            "escape": self.quote,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": TIMESTAMP_FORMAT,
        }

    def reader_options(self) -> dict:
        """Return CSV reader options that fail fast when the header or a value does not match the schema.

        The line separator is detected from the header. Headerless multiline files set it explicitly, because
        the first line break could be inside a value.
        """
        strict_options = {"mode": "FAILFAST", "enforceSchema": False}
        line_sep_options = (
            {"lineSep": "\n"} if self.multiline and not self.header else {}
        )
        return (
            self._options()
            | strict_options
            | line_sep_options
            | {"multiLine": self.multiline, "nullValue": NULL_MARKER}
        )

    def unescaped(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.multiline
            else _replace_in_string_columns(
                df, ((new, old) for old, new in reversed(ESCAPES))
            )
        )

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read files with `schema`, or as string columns if omitted. Without a header, columns are matched by position."""
        return self.unescaped(
            spark.read.options(**self.reader_options()).csv(path, schema)
        )

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        mode: str = "errorifexists",
        compressed: bool = False,
    ) -> None:
        """Write a directory of delimited files. Fails if the path exists, unless `mode` is overridden."""
        output_df = df if self.multiline else _replace_in_string_columns(df, ESCAPES)
        options = (
            self._options()
            | {"emptyValue": self.quote * 2}
            | (COMPRESSION_OPTIONS if compressed else {})
        )
        output_df.write.mode(mode).partitionBy(*partition_by).options(**options).csv(
            path
        )


CSV = Dialect()
HEADERLESS_CSV = Dialect(header=False)
SPLITTABLE_CSV = Dialect(multiline=False)
POS_DIALECT = Dialect(sep="|", multiline=False)


@dataclass(frozen=True)
class Feed:
    """The schema and file dialect of a source extract."""

    schema: str
    dialect: Dialect

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.dialect.read(spark, path, self.schema)

    def sample(self, spark: SparkSession, path: str, fraction: float) -> DataFrame:
        """Sample about `fraction` of the rows. Single-line dialects parse only the sampled lines, with headers as nulls."""
        if self.dialect.multiline:
            return self.read(spark, path).sample(fraction, seed=0)
        options = self.dialect.reader_options() | {"mode": "PERMISSIVE"}
        record = from_csv(
            "value", self.schema, {name: str(value) for name, value in options.items()}
        )
        sampled_lines = spark.read.text(path).sample(fraction, seed=0)
        return self.dialect.unescaped(
            sampled_lines.select(record.alias("record")).select("record.*")
        )

    def stream(self, spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
        options = self.dialect.reader_options() | {
            "maxFilesPerTrigger": files_per_batch
        }
        return self.dialect.unescaped(
            spark.readStream.schema(self.schema).options(**options).csv(path)
        )


FEEDS = {
    "receipt_headers": Feed(schemas.RECEIPT_HEADERS, POS_DIALECT),
    "receipt_lines": Feed(schemas.RECEIPT_LINES_SCHEMA, POS_DIALECT),
    "receipt_payments": Feed(schemas.RECEIPT_PAYMENTS_SCHEMA, POS_DIALECT),
    "item_master": Feed(schemas.ITEM_MASTER_SCHEMA, Dialect(sep="|")),
    "member_master": Feed(schemas.MEMBER_MASTER_SCHEMA, Dialect(sep="|", header=False)),
    "member_tracts": Feed(f"mbrshp_sid bigint, {schemas.TRACT_SCHEMA}", CSV),
    "member_usercodes": Feed("mbrshp_sid bigint, usercode string", CSV),
    "member_awards": Feed(f"mbrshp_sid bigint, {schemas.AWARD_SCHEMA}", CSV),
    "member_history": Feed(schemas.MEMBER_HISTORY_SCHEMA, Dialect(sep="|", quote="'")),
    "member_segments": Feed(
        "mbrshp_sid bigint, eff_dt date, first_code string, second_code string", CSV
    ),
    "email_events": Feed(schemas.EMAIL_EVENTS_SCHEMA, HEADERLESS_CSV),
    "coupon_events": Feed(schemas.COUPON_EVENTS_SCHEMA, CSV),
    "campaign_offers": Feed(schemas.CAMPAIGN_OFFERS_SCHEMA, CSV),
    "sales_control": Feed(schemas.SALES_CONTROL_SCHEMA, CSV),
    "payment_control": Feed(schemas.PAYMENT_CONTROL_SCHEMA, CSV),
    "line_row_control": Feed(schemas.LINE_ROW_CONTROL_SCHEMA, POS_DIALECT),
    "payment_row_control": Feed(schemas.PAYMENT_ROW_CONTROL_SCHEMA, POS_DIALECT),
}
