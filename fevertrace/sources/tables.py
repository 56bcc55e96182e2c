"""Source table definitions: schemas, date and numeric columns, and storage locations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fevertrace.functions.generators import evaluate_once
from fevertrace.functions.parsing import (
    finite_or_null,
    parse_date,
    parse_number,
    quote_identifier,
)
from fevertrace.sources.files import read_csv, read_parquet
from fevertrace.sources.folders import exists, get_size_in_bytes

ARRIVAL_TIME_COLUMN = "reported_at"
TERMS = ("cold", "flu", "pneumonia", "coronavirus")
# Typical Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Source:
    """A table's source file or directory. ``names`` maps canonical to source column names.

    Set ``line_breaks=False`` for CSV without multiline values, so files can be split across tasks.
    """

    path: str
    file_format: Literal["parquet", "csv"] = "parquet"
    names: Mapping[str, str] = field(default_factory=dict)
    line_breaks: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all columns with their source names and types."""
        if self.file_format == "csv":
            return read_csv(spark, self.path, line_breaks=self.line_breaks)
        return read_parquet(spark, self.path)


# Input to an analysis: a data directory, or a mapping from each required table name to its source.
DataLocation = str | Mapping[str, Source]


@dataclass(frozen=True)
class Table:
    """A table whose date and numeric columns may be stored as strings or as native types."""

    name: str
    columns: Mapping[str, str]
    dates: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    dated_by: str | None = None
    natural_key: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The raw table's schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def exported(self) -> list[str]:
        """The columns of the original CSV export: all except the loader's arrival timestamp."""
        return [name for name in self.columns if name != ARRIVAL_TIME_COLUMN]

    def path(self, base_dir: str) -> str:
        """Return the path of the table's Parquet file or directory under ``base_dir``."""
        return f"{base_dir}/{self.name}.parquet"

    def source(self, spark: SparkSession, data_dir: DataLocation) -> Source:
        """Resolve the table's source, falling back to ``<name>.csv`` if there is no Parquet."""
        if isinstance(data_dir, Mapping):
            if self.name not in data_dir:
                raise ValueError(f"no source is given for the table {self.name}")
            return data_dir[self.name]
        csv_path = f"{data_dir}/{self.name}.csv"
        if not exists(spark, self.path(data_dir)) and exists(spark, csv_path):
            return Source(csv_path, "csv")
        return Source(self.path(data_dir))

    def stored(
        self, spark: SparkSession, data_dir: DataLocation, *columns: str
    ) -> DataFrame:
        """Read the given columns (default: all), keeping the stored types of dates and numbers.

        A missing column raises an error, except for the arrival timestamp when no columns are
        explicitly requested.
        """
        source = self.source(spark, data_dir)
        df = source.read(spark)
        dtypes, select_exprs = dict(df.dtypes), []
        for name in columns or self.columns:
            source_name = source.names.get(name, name)
            declared_type = self.columns[name]
            if source_name in dtypes:
                column = col(quote_identifier(source_name))
                skip_cast = dtypes[source_name] == declared_type or name in (
                    *self.dates,
                    *self.numbers,
                )
                select_exprs.append(
                    (column if skip_cast else column.try_cast(declared_type)).alias(
                        name
                    )
                )
            elif columns or name != ARRIVAL_TIME_COLUMN:
                raise ValueError(
                    f"{source.path} has no column {source_name!r}, only {list(dtypes)}"
                )
        return df.select(*select_exprs)

    def raw(
        self, spark: SparkSession, data_dir: DataLocation, *columns: str
    ) -> DataFrame:
        """Read the given columns (default: all), with dates and numbers as strings."""
        df = self.stored(spark, data_dir, *columns)
        typed_columns = [
            name for name, data_type in df.dtypes if data_type != self.columns[name]
        ]
        return df.withColumns(
            {name: col(name).cast("string") for name in typed_columns}
        )

    def spread(self, spark: SparkSession, data_dir: DataLocation) -> DataFrame:
        """Read like ``raw``, repartitioning if the table has less than one row group per core.

        Use this when the per-row processing cost far outweighs the cost of a shuffle.
        """
        df = self.raw(spark, data_dir)
        n_cores = spark.sparkContext.defaultParallelism
        n_bytes = get_size_in_bytes(spark, self.source(spark, data_dir).path)
        return df if n_bytes >= n_cores * ROW_GROUP_BYTES else df.repartition(n_cores)

    def typed(
        self, spark: SparkSession, data_dir: DataLocation, *columns: str
    ) -> DataFrame:
        """Read the given columns (default: all), with dates and numbers parsed to native types."""
        return self.parse(self.stored(spark, data_dir, *columns))

    def parse(self, df: DataFrame, *columns: str) -> DataFrame:
        """Apply the same parsing as ``typed`` to an existing DataFrame, such as a stream."""
        df = df.select(*columns) if columns else df
        # Parse dates first so that downstream date filters run before any numbers are parsed.
        return parse_columns(
            parse_columns(df, self.dates, "date"), self.numbers, "double"
        )


def parse_columns(
    df: DataFrame, columns: Sequence[str], data_type: Literal["date", "double"]
) -> DataFrame:
    """Convert ``columns`` to ``data_type``, preserving column order and skipping missing columns.

    Only strings are parsed. Native date columns are left unchanged to allow predicate pushdown.
    """
    dtypes = dict(df.dtypes)
    parser = parse_date if data_type == "date" else parse_number
    replacements, parsed_columns = {}, []
    for name in filter(dtypes.get, columns):
        if dtypes[name] == "string":
            parsed_columns.append(parser(name).alias(name))
            replacements[name] = f"_parsed.{name}"
        else:
            column = col(name).cast(data_type)
            replacements[name] = (
                column if data_type == "date" else finite_or_null(column)
            ).alias(name)
    if parsed_columns:
        df = df.withColumn("_parsed", evaluate_once(struct(*parsed_columns)))
    return (
        df.select(*[replacements.get(name, name) for name in dtypes])
        if replacements
        else df
    )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_CASE_DATE_COLUMNS = (
    "symptom_onset_date",
    "confirmed_date",
    "released_date",
    "deceased_date",
)
_WEATHER_MEASURE_COLUMNS = ("avg_temp", "min_temp", "max_temp", "precipitation")

PATIENTS = Table(
    "patient_info",
    _string_columns(
        "patient_id", "sex", "age", "province", "city", "infection_case", "infected_by"
    )
    | _string_columns(*_CASE_DATE_COLUMNS, "outcome")
    | {ARRIVAL_TIME_COLUMN: "timestamp_ntz"},
    dates=_CASE_DATE_COLUMNS,
    dated_by="confirmed_date",
    natural_key=("patient_id",),
)
WEATHER = Table(
    "weather",
    _string_columns("station", "province", "weather_date", *_WEATHER_MEASURE_COLUMNS)
    | {ARRIVAL_TIME_COLUMN: "timestamp_ntz"},
    dates=("weather_date",),
    numbers=_WEATHER_MEASURE_COLUMNS,
    dated_by="weather_date",
    natural_key=("station", "weather_date"),
)
SEARCHES = Table(
    "search_trend",
    _string_columns("search_date", "province", "city", *TERMS),
    dates=("search_date",),
    numbers=TERMS,
    dated_by="search_date",
    natural_key=("province", "city", "search_date"),
)
STUDY_TABLES = (PATIENTS, WEATHER, SEARCHES)

UPLOADS = Table(
    "patient_uploads",
    {"file_id": "bigint", "line_no": "bigint", "uploaded_at": "timestamp_ntz"}
    | _string_columns("line_text"),
)
BOOK_LINES = Table(
    "book_lines", {"book_id": "bigint", "line_no": "bigint", "line_text": "string"}
)
STORY_LINES = Table("story_lines", BOOK_LINES.columns)
STOPWORDS = Table("stopwords", _string_columns("word"))
DOCUMENTS = Table("documents", {"doc_id": "bigint"} | _string_columns("text", "lang"))
RATINGS = Table(
    "ratings", {"person_id": "bigint", "person_name": "string", "rating": "double"}
)
TRIANGLES = Table(
    "triangles", dict.fromkeys(("triangle_id", "side_a", "side_b", "side_c"), "bigint")
)

_OTHER_TABLES = (
    UPLOADS,
    BOOK_LINES,
    STORY_LINES,
    STOPWORDS,
    DOCUMENTS,
    RATINGS,
    TRIANGLES,
)
TABLES = {table.name: table for table in (*STUDY_TABLES, *_OTHER_TABLES)}
