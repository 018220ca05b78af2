"""Named Parquet tables under one root folder, published through catalog views.

Each table name is a catalog view over a *backing* table, one Parquet folder
per version.  Replacing a table writes a fresh backing version and only then
repoints the view, so a failed write (or a failed data-quality check) leaves
the previously published rows readable, and a job may read the table it
replaces.  Appends go to the current backing version.

The catalog is whatever the session uses (an in-memory catalog in tests, a
metastore on a cluster); the data lives below ``root``, which should be shared
storage.  One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlake.operators.quality import (Rule, check_fail_rules, keep_passing, observe_rules,
                                        violation_counts)

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
# Table-property prefix of the rule-violation counts of the last refresh.
VIOLATIONS = "martlake.violations."
# Partitions added to a table by one statement.
PARTITIONS_PER_STATEMENT = 500


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lakehouse:
    """A set of named tables stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self.database = database or f"lake_{digest}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION {_quote(self.root + '/_catalog')}")

    # ------------------------------------------------------------------ names
    def name(self, table: str) -> str:
        """Fully qualified name of a published table."""
        if not _NAME.match(table):
            raise ValueError(f"invalid table name: {table!r}")
        return f"`{self.database}`.`{table}`"

    def path(self, *parts: str) -> str:
        """A folder below the root (stream output, checkpoints, state)."""
        return "/".join([self.root, *parts])

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        """The published rows of ``table``."""
        return self.spark.table(self.name(table))

    def properties(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def _user_properties(self, table: str) -> dict[str, str]:
        """Properties set by jobs (tier tags and the like), without bookkeeping keys."""
        return {k: v for k, v in self.properties(table).items()
                if not k.startswith("martlake.") and not k.startswith("view.")
                and k != "transient_lastDdlTime"}

    def _backing(self, table: str) -> str | None:
        """Name of the backing table the view of ``table`` reads."""
        if not self.exists(table):
            return None
        return self.properties(table).get("martlake.backing")

    def stored_rows(self, table: str) -> DataFrame:
        """The rows of ``table`` read from its files, so that Spark's ``_metadata`` column is at hand."""
        return self.spark.table(f"`{self.database}`.`{self._backing(table)}`")

    # ------------------------------------------------------------- publishing
    def _publish(self, table: str, backing: str, columns: Sequence[str],
                 comment: str | None, properties: dict[str, str] | None) -> None:
        props = dict(properties or {})
        props["martlake.backing"] = backing
        prop_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
        cols = ", ".join(f"`{c}`" for c in columns)
        comment_sql = f"COMMENT {_quote(comment)} " if comment else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(table)} {comment_sql}"
            f"TBLPROPERTIES ({prop_sql}) AS SELECT {cols} FROM `{self.database}`.`{backing}`")

    def _new_backing(self, table: str) -> tuple[str, str]:
        version = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "_" + uuid.uuid4().hex[:8]
        return f"{table}__v{version}", self.path(table, f"v{version}")

    def _write_version(self, table: str, df: DataFrame, partition_by: Sequence[str],
                       bucket_by: tuple[int, Sequence[str]] | None = None) -> str:
        backing, path = self._new_backing(table)
        if partition_by:
            # Rows of one partition value go to few writers; adaptive execution
            # splits a skewed value over several and merges small ones.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            count, cols = bucket_by
            writer = writer.bucketBy(count, *cols).sortBy(*cols)
        writer.saveAsTable(f"`{self.database}`.`{backing}`")
        return backing

    def replace(self, table: str, df: DataFrame, *, rules: Sequence[Rule] = (),
                merge_schema: bool = False, partition_by: Sequence[str] = (),
                bucket_by: tuple[int, Sequence[str]] | None = None,
                comment: str | None = None,
                properties: dict[str, str] | None = None) -> DataFrame:
        """Replace the rows of ``table`` with ``df`` and publish them.

        Every rule in ``rules`` is counted over the rows of ``df`` while the
        new version is written (kept as table properties, see
        :meth:`rule_counts`); rows breaking a ``drop`` rule are left out; a
        ``fail`` rule with any violation raises :class:`RuleViolation` before
        the view is switched, so readers keep seeing the old rows.  With ``merge_schema``,
        columns the old table has and ``df`` lacks are kept (as NULL): the
        result has the old columns first, then the new ones.  ``bucket_by`` =
        (count, columns) stores the rows hash-bucketed and sorted by those
        columns, so later joins and aggregations on them read this table
        without a shuffle.
        """
        if merge_schema and self.exists(table):
            old = self.table(table)
            df = old.limit(0).unionByName(df, allowMissingColumns=True)
        observation, counts = None, {}
        if rules and partition_by:
            # The plan of a rebalanced write may skip observed counts when no row is left.
            counts = {r["rule"]: r["violations"] for r in violation_counts(df, rules).collect()}
            df = keep_passing(df, rules)
        elif rules:
            observation = Observation(f"{table}_rules_{uuid.uuid4().hex[:6]}")
            df = keep_passing(observe_rules(df, rules, observation), rules)
        backing = self._write_version(table, df, partition_by, bucket_by)
        if properties is None and self.exists(table):
            properties = self._user_properties(table)
        properties = dict(properties or {})
        if observation is not None:
            counts = observation.get
        if rules:
            check_fail_rules(counts, rules, table)
            for rule in rules:
                properties[f"{VIOLATIONS}{rule.name}"] = str(int(counts.get(rule.name) or 0))
        self._publish(table, backing, df.columns, comment, properties)
        return self.table(table)

    def set_properties(self, table: str, properties: dict[str, str]) -> None:
        """Add or change properties of a published table."""
        prop_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
        self.spark.sql(f"ALTER VIEW {self.name(table)} SET TBLPROPERTIES ({prop_sql})")

    def rule_counts(self, table: str) -> dict[str, int]:
        """Violations of each rule counted by the refresh that published ``table``."""
        return {k[len(VIOLATIONS):]: int(v) for k, v in self.properties(table).items()
                if k.startswith(VIOLATIONS)}

    def _declare(self, table: str, schema: StructType, partition_by: Sequence[str], folder: str | None = None) -> str:
        """Declare a new version of ``table``, empty or over the files of ``folder``; returns its name."""
        backing, path = self._new_backing(table)
        path = folder or path
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitions = ""
        if partition_by:
            partitions = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        self.spark.sql(f"CREATE TABLE `{self.database}`.`{backing}` ({columns}) USING parquet"
                       f"{partitions} LOCATION {_quote(path)}")
        return backing

    def create_or_replace(self, table: str, schema: StructType | str,
                          partition_by: Sequence[str] = (), comment: str | None = None,
                          properties: dict[str, str] | None = None) -> DataFrame:
        """Publish an empty table with ``schema``, discarding the old rows.

        The empty version is declared in the catalog (DDL only, no Spark job).
        """
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        backing = self._declare(table, schema, partition_by)
        if properties is None and self.exists(table):
            properties = self._user_properties(table)
        self._publish(table, backing, schema.fieldNames(), comment, properties)
        return self.table(table)

    def create_if_absent(self, table: str, schema: StructType | str, **kwargs) -> DataFrame:
        """Publish an empty table with ``schema`` unless ``table`` exists."""
        if not self.exists(table):
            self.create_or_replace(table, schema, **kwargs)
        return self.table(table)

    def truncate(self, table: str) -> DataFrame:
        """Empty ``table``, keeping its schema and properties."""
        current = self.table(table)
        return self.replace(table, current.limit(0))

    def append(self, table: str, df: DataFrame, *, rules: Sequence[Rule] = ()) -> DataFrame:
        """Append ``df`` to ``table`` by column position.

        ``fail`` rules are counted first and the append is refused on any
        violation, so nothing partial is added.
        """
        fail_rules = [r for r in rules if r.action == "fail"]
        if fail_rules:
            counts = {r["rule"]: r["violations"] for r in violation_counts(df, fail_rules).collect()}
            check_fail_rules(counts, fail_rules, table)
        backing = self._backing(table)
        if backing is None:
            raise ValueError(f"table {table} does not exist")
        backing_name = f"`{self.database}`.`{backing}`"
        # Columns map by position onto the published columns, then by name onto
        # the backing table, whose partition columns come last.
        named = df.toDF(*self.table(table).columns)
        named.select(*self.spark.table(backing_name).columns).write.insertInto(backing_name)
        return self.table(table)

    def insert_columns(self, table: str, df: DataFrame, **kwargs) -> DataFrame:
        """Append ``df`` to the named columns of ``table``.

        Each column of ``df`` is cast to the type of the target column of the
        same name; target columns ``df`` lacks are NULL.
        """
        target = self.table(table).schema
        given = {c.lower(): c for c in df.columns}
        cols: list[Column] = []
        for field in target.fields:
            source = given.get(field.name.lower())
            value = F.col(source) if source is not None else F.lit(None)
            cols.append(value.cast(field.dataType).alias(field.name))
        return self.append(table, df.select(*cols), **kwargs)

    def register_path(self, table: str, path: str, fmt: str = "parquet",
                      schema: StructType | None = None, comment: str | None = None,
                      properties: dict[str, str] | None = None) -> DataFrame:
        """Publish the files at ``path`` (e.g. a stream's output) as ``table``.

        ``schema`` fixes the published columns, their order and types: partition
        columns of a file layout otherwise come last, with types guessed from
        their values.  While there are no files yet, an empty table is published.
        """
        if schema is not None and self.spark.read.schema(schema).format(fmt).load(path).isEmpty():
            return self.create_or_replace(table, schema, comment=comment, properties=properties)
        cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                         for f in schema.fields) if schema is not None else "*"
        return self.define(table, f"SELECT {cols} FROM {fmt}.`{path}`", comment,
                           {**(properties or {}), "martlake.path": path})

    def register_grown_path(self, table: str, path: str, schema: StructType, added: Sequence[str], rescued_col: str,
                            properties: dict[str, str] | None = None) -> DataFrame:
        """Publish the Parquet files at ``path``, whose older ones lack the ``added`` columns.

        Such a column is filled from the text that older rows keep under its name
        in the map ``rescued_col``, which then no longer shows it.  Text that does
        not fit the column's type stays in the map.  No file is rewritten.
        """
        backing = self._declare(table, schema, [], path)
        rescued = f"`{rescued_col}`"
        fits = {name: f"try_cast({{}} AS {schema[name].dataType.simpleString()})" for name in added}
        shown = "map_filter({}, (k, v) -> NOT ({}))".format(
            rescued, " OR ".join(f"k = {_quote(n)} AND {fit.format('v')} IS NOT NULL" for n, fit in fits.items()))
        columns = []
        for name in schema.fieldNames():
            value = f"`{name}`"
            if name in fits:
                value = f"coalesce(`{name}`, {fits[name].format(f'{rescued}[{_quote(name)}]')})"
            elif name == rescued_col:
                value = f"if(size({shown}) > 0, {shown}, NULL)"
            columns.append(f"{value} AS `{name}`")
        return self.define(table, f"SELECT {', '.join(columns)} FROM `{self.database}`.`{backing}`",
                           properties={**(properties or {}), "martlake.path": path})

    def register_partitions(self, table: str, schema: StructType, partition: str, folders: dict[str | None, str],
                            properties: dict[str, str] | None = None) -> DataFrame:
        """Publish ``table`` over folders that exist already, one for each value of ``partition``."""
        backing = self._declare(table, schema, [partition])
        specs = [f"PARTITION (`{partition}` = {'null' if value is None else _quote(value)}) LOCATION {_quote(folder)}"
                 for value, folder in folders.items()]
        for first in range(0, len(specs), PARTITIONS_PER_STATEMENT):
            self.spark.sql(f"ALTER TABLE `{self.database}`.`{backing}` ADD "
                           + " ".join(specs[first:first + PARTITIONS_PER_STATEMENT]))
        self._publish(table, backing, schema.fieldNames(), None, properties)
        return self.table(table)

    def derive(self, table: str, source: str, columns: Sequence[str], where: str | None = None,
               comment: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
        """Publish ``table`` as a view selecting ``columns`` of table ``source``.

        No data is copied: readers of ``table`` always see the current rows of
        ``source`` (filtered by ``where``).
        """
        cols = ", ".join(f"`{c}`" for c in columns)
        where_sql = f" WHERE {where}" if where else ""
        return self.define(table, f"SELECT {cols} FROM {self.name(source)}{where_sql}", comment,
                           {**(properties or {}), "martlake.source": source})

    def define(self, table: str, query: str, comment: str | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
        """Publish ``table`` as the view of the SQL ``query``, with its metadata."""
        prop_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in (properties or {}).items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} "
                       + (f"COMMENT {_quote(comment)} " if comment else "")
                       + (f"TBLPROPERTIES ({prop_sql}) " if prop_sql else "") + f"AS {query}")
        return self.table(table)

    def row_counts(self, tables: Sequence[str] | dict[str, str]) -> DataFrame:
        """One row per table: ``table_name`` and its current ``row_count``.

        ``tables`` lists table names, or maps report labels to table names.
        """
        labels = tables if isinstance(tables, dict) else {t: t for t in tables}
        parts = [self.table(t).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(label).alias("table_name"), "row_count")
                 for label, t in labels.items()]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
