"""Read input tables with their declared schemas and convert empty strings to null."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wavelift import codes, schemas
from wavelift.functions.text import empty_as_null
from wavelift.operators.reshape import union_by_name
from wavelift.session import COMPRESSION, run_in_parallel, materialize
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.external import CATALOG, ExternalTable, SchemaError

# Stored tables that are seeded from the input data.
STATE_TABLES = ("whitelist", "progress", "customer_names")

# Builds a derived table that depends only on the sources, not on the wave.
Derivation = Callable[["Sources"], DataFrame]


def filter_and_clean(rows: DataFrame, **filters: object) -> DataFrame:
    """Filter rows by column value, then convert empty strings to null.

    A tuple matches any of its values, and None disables that filter. Filters are applied first,
    because filtering on a cleaned column would prevent predicate pushdown.
    """
    for column, value in filters.items():
        if value is not None:
            rows = rows.filter(
                col(column).isin(*value if isinstance(value, tuple) else [value])
            )
    return empty_as_null(rows)


def select_item_columns(items: DataFrame) -> DataFrame:
    """Select the order item columns, aliased to the names used by the plans."""
    return items.selectExpr(
        "busn_inter_ident AS order_id",
        "prod_ident",
        "actn AS action",
        "inter_status AS item_status",
    )


class Sources:
    """Reads input tables from ``<folder>/<table>.parquet``, unless overridden in the settings.

    Accessors standardize the join key names (``prod_ident``, ``order_id``, ``customer_id``,
    ``subscriber_id``), so that plans can join by name. Tables are loaded lazily, and
    :class:`SchemaError` is raised if a declared column is missing or has the wrong type.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        if unknown_tables := settings.inputs.keys() - schemas.INPUT_SCHEMAS.keys():
            raise SchemaError(
                f"no such input table: {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._remote_names = settings.remote_names
        self._elsewhere = {"load_acks": settings.ack_tables, **settings.inputs}
        self._opened: dict[str, DataFrame] = {}
        self._kept: dict[Derivation, DataFrame] = {}
        self._wave_attributes: DataFrame | None = None

    def parts(self, table: str) -> Sequence[ExternalTable]:
        """Return the external tables that make up an input table."""
        default_source = ExternalTable("parquet", f"{self._folder}/{table}.parquet")
        return self._elsewhere.get(table) or [default_source]

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's file-based sources."""
        return [
            part.location
            for part in self.parts(table)
            if part.format not in (CATALOG, "jdbc")
        ]

    def verify(self, *tables: str) -> None:
        """Validate table schemas up front, so that a job fails before it writes anything."""
        run_in_parallel(self.spark, self.raw, tables)
        if "customer_names" in tables:
            self.remote_names()

    def raw(self, table: str) -> DataFrame:
        """Return a table as stored, preserving empty strings."""
        if table not in self._opened:
            try:
                parts = [
                    part.read(self.spark, schemas.INPUT_SCHEMAS[table])
                    for part in self.parts(table)
                ]
            except SchemaError as exc:
                raise SchemaError(f"{table}: {exc}") from exc
            self._opened[table] = union_by_name(*parts)
        return self._opened[table]

    def refresh(self, table: str) -> None:
        """Invalidate a table's cached DataFrame, so that the next read picks up new files."""
        self._opened.pop(table, None)

    def table(self, table: str, **filters: object) -> DataFrame:
        """Return a table with its source column names, after applying :func:`filter_and_clean`."""
        return filter_and_clean(self.raw(table), **filters)

    def derived(self, derivation: Derivation) -> DataFrame:
        """Return a derived table as materialized by :meth:`keep`, or else its lazy plan."""
        return self._kept[derivation] if derivation in self._kept else derivation(self)

    def keep(self, *derivations: Derivation) -> None:
        """Materialize derived tables in the scratch folder for reuse by later stages and waves."""
        missing = [
            derivation for derivation in derivations if derivation not in self._kept
        ]
        materialized = run_in_parallel(
            self.spark,
            lambda derive: materialize(derive(self), compression=COMPRESSION),
            missing,
        )
        self._kept.update(zip(missing, materialized))

    def products(self, repo: str = codes.INSTALLED, **filters: object) -> DataFrame:
        """Return products as ``prod_ident``, ``parent_ident``, ``prod_num``, ``status``."""
        products = self.table("products", repo=repo, **filters)
        return products.selectExpr(
            "ident AS prod_ident", "parent_ident", "prod_num", "status"
        )

    def split_attributes(self) -> None:
        """Materialize the attributes used by waves in one scan, partitioned by repo and name.

        The attribute table is the largest input and isn't clustered by name, so reading a single
        attribute requires a full scan. Call this first in jobs that read attributes repeatedly.
        """
        if self._wave_attributes is None:
            partition_filters = {
                "repo": (codes.INSTALLED, codes.CAPTURE),
                "prod_spec_char_ident": codes.WAVE_ATTRS,
            }
            wave_attrs = self.table("product_attrs", **partition_filters)
            self._wave_attributes = materialize(
                wave_attrs, [*partition_filters], COMPRESSION
            )

    def attributes(self, *names: str, repo: str = codes.INSTALLED) -> DataFrame:
        """Return ``prod_ident``, ``attr_name``, ``val`` for the given attributes (default: all)."""
        df = self._wave_attributes
        if df is None or not names or not set(names) <= set(codes.WAVE_ATTRS):
            df = self.raw("product_attrs")
        df = filter_and_clean(df, repo=repo, prod_spec_char_ident=names or None)
        return df.selectExpr("prod_ident", "prod_spec_char_ident AS attr_name", "val")

    def attribute(
        self, name: str, alias: str, repo: str = codes.INSTALLED
    ) -> DataFrame:
        """Return ``prod_ident`` and one attribute as ``alias``. A product may have several rows."""
        return self.attributes(name, repo=repo).selectExpr(
            "prod_ident", f"val AS {alias}"
        )

    def subscribers(self, repo: str = codes.INSTALLED) -> DataFrame:
        """Return the mapping from ``prod_ident`` to ``subscriber_id``."""
        return self.attribute(codes.SUBSCRIBER_ATTR, "subscriber_id", repo)

    def roles(self, *names: str) -> DataFrame:
        """Return ``prod_ident``, ``role``, ``customer_id``, ``customer_code``, optionally filtered by role."""
        return self.table("product_roles", involve_role=names or None).selectExpr(
            "prod_ident",
            "involve_role AS role",
            "ref_party_ident AS customer_id",
            "ref_busn_ident AS customer_code",
        )

    def owners(self) -> DataFrame:
        """Return ``prod_ident`` and ``customer_id``, with one row per customer role."""
        return self.roles(codes.CUSTOMER_ROLE).select("prod_ident", "customer_id")

    def headers(self, repo: str, **filters: object) -> DataFrame:
        """Return order headers as ``order_id``, ``order_status``, ``created``, ``completed_at``."""
        return self.table("order_headers", repo=repo, **filters).selectExpr(
            "ident AS order_id",
            "inter_status AS order_status",
            "created",
            "inter_date_compl AS completed_at",
        )

    def items(self, repo: str, *actions: str) -> DataFrame:
        """Return ``order_id``, ``prod_ident``, ``action``, ``item_status``, optionally filtered by action."""
        return select_item_columns(
            self.table("order_items", repo=repo, actn=actions or None)
        )

    def order_attributes(self, *names: str) -> DataFrame:
        """Return ``order_id``, ``att_name``, ``att_val`` for the given fulfilment order attributes."""
        df = self.table("order_attrs", att_name=names)
        return df.withColumnRenamed("order_ident", "order_id")

    def accounts(self) -> DataFrame:
        """Return accounts as ``customer_id``, ``type_code``."""
        return self.table("accounts").toDF("customer_id", "type_code")

    def remote_names(self, wave: int | None = None) -> DataFrame:
        """Return customer names from the remote system, optionally filtered by wave."""
        if self._remote_names:
            return filter_and_clean(
                self._remote_names.read(self.spark, schemas.NAMES_SCHEMA),
                mig_load_num=wave,
            )
        return self.table("customer_names", repo=codes.REMOTE, mig_load_num=wave).drop(
            "repo"
        )

    def acks(self, **filters: object) -> DataFrame:
        """Return the target system's acknowledgements, pushing filters down to each ack table."""
        return self.table("load_acks", **filters)

    def initial_state(self, table: str) -> DataFrame | None:
        """Return a stored table's seed data from the inputs, or None if it isn't seeded."""
        if table == "customer_names":
            return self.table(table, repo=codes.LOCAL).drop("repo")
        return self.table(table) if table in STATE_TABLES else None
