"""A star schema in a catalog namespace, with atomic full refreshes.

Spark can't replace four tables in one transaction, so each load is staged in its own partition of
the four ``<table>_loads`` tables, and readers query views over the latest published load.
Publishing appends one row to ``published_loads``, which switches all four views atomically.
Rejected or interrupted loads are never published. Old loads are retained until you expire them.
Other sessions on the same catalog see a new load after ``REFRESH TABLE published_loads``.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.checks import constraint_violations
from tillwise.schemas import STAR_SCHEMAS
from tillwise.session import for_each_table
from tillwise.sources.exports import read_star_export
from tillwise.sources.folders import make_folder
from tillwise.sources.tables import Star

PUBLISHED_LOADS_TABLE = "published_loads"

_LOAD_COLUMNS = "load_no BIGINT, load_id STRING"


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of one load attempt."""

    offered: Star
    violations: list[Row]
    """The violated constraints, as rows returned by ``constraint_violations``."""

    @property
    def accepted(self) -> bool:
        """Whether the staged tables passed validation and were published."""
        return not self.violations


class Warehouse:
    """Manages the star schema in ``namespace``, creating the namespace and tables if needed.

    Data is stored under ``location``, by default within the session's warehouse directory.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(f"Not a plain namespace name: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        default_location = f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace}.db"
        self.location = make_folder(spark, location or default_location)
        self._published = f"{namespace}.{PUBLISHED_LOADS_TABLE}"
        self._create_if_absent()
        self._catch_up()

    def read(self) -> Star:
        """Return the four views over the latest published load."""
        self._catch_up()
        return {
            name: self.spark.table(f"{self.namespace}.{name}") for name in STAR_SCHEMAS
        }

    def refresh(self, export_dir: str, keep_empty: bool = False) -> RefreshResult:
        """Replace all four tables with their CSV exports, unless a constraint is violated.

        Empty strings are read as null, unless they are quoted and ``keep_empty`` is set.
        """
        exports = read_star_export(self.spark, export_dir, keep_empty)
        load_id = uuid.uuid4().hex
        staged = for_each_table(
            exports, lambda name, df: self._stage(load_id, name, df)
        )
        violations = constraint_violations(staged).filter("violations > 0")
        result = RefreshResult(
            staged, violations.collect()
        )  # At most one row per constraint.
        if result.accepted:
            self._publish(load_id)
        return result

    def _stage(self, load_id: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.location}/{name}/load_id={load_id}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _publish(self, load_id: str) -> None:
        self._register(load_id)
        load_no = self._catch_up() + 1
        self.spark.sql(
            f"INSERT INTO {self._published} VALUES ({load_no}, {_to_sql_literal(load_id)})"
        )

    def _catch_up(self) -> int:
        """Register the latest load published by any application and return its load number."""
        self.spark.catalog.refreshTable(self._published)
        latest = self.spark.table(self._published).orderBy(F.desc("load_no")).first()
        if latest is None:
            return 0
        self._register(latest.load_id)
        return latest.load_no

    def _register(self, load_id: str) -> None:
        for name in STAR_SCHEMAS:
            self.spark.sql(
                f"ALTER TABLE {self.namespace}.{name}_loads"
                f" ADD IF NOT EXISTS PARTITION (load_id = {_to_sql_literal(load_id)})"
            )

    def _create_if_absent(self) -> None:
        sql = self.spark.sql
        latest_load_query = f"SELECT max_by(load_id, load_no) FROM {self._published}"
        sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {_to_sql_literal(self.location)}"
        )
        self._create_table(self._published, PUBLISHED_LOADS_TABLE, _LOAD_COLUMNS)
        for name, schema in STAR_SCHEMAS.items():
            view = f"{self.namespace}.{name}"
            self._create_table(
                f"{view}_loads", name, schema.toDDL(), "PARTITIONED BY (load_id STRING)"
            )
            sql(
                f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {', '.join(schema.names)}"
                f" FROM {view}_loads WHERE load_id = ({latest_load_query})"
            )

    def _create_table(
        self, table: str, subdir: str, columns: str, partition_clause: str = ""
    ) -> None:
        path = make_folder(self.spark, f"{self.location}/{subdir}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {partition_clause}"
            f" LOCATION {_to_sql_literal(path)}"
        )


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from the latest published load under ``location``, bypassing the catalog."""
    loads = spark.read.schema(_LOAD_COLUMNS).parquet(
        f"{location}/{PUBLISHED_LOADS_TABLE}"
    )
    latest = loads.orderBy(F.desc("load_no")).take(1)
    paths = (f"{location}/{name}/load_id={load.load_id}" for load in latest)
    return spark.read.schema(STAR_SCHEMAS[name]).parquet(*paths)


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
