"""Reports on source data quality issues that cause dropped rows, duplicates or skew in a wave."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    lower,
    overlay,
    regexp_replace,
    when,
    xxhash64,
)

from wavelift import codes
from wavelift.functions.logic import total
from wavelift.functions.text import decode_prefix
from wavelift.operators.joins import find_duplicate_keys, semi_join, skew_join
from wavelift.operators.reshape import (
    COPIES_COL,
    max_row_per_key,
    union_by_name,
    sum_by_key,
    collapse_duplicates,
)
from wavelift.plans import orders
from wavelift.schemas import PROGRESS_FLAGS, TARGETS
from wavelift.session import materialize
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources


class _ForeignKey(NamedTuple):
    """A column that references the primary key of a target table."""

    table: str
    column: str
    target: str
    # SQL expression on the referencing row giving the target repo; None if the target has no repos.
    repo: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


_PRIMARY_KEYS = {
    "products": "ident",
    "order_headers": "ident",
    "order_items": "ident",
    "accounts": "integration_id",
    "product_specs": "prod_num",
}
_FOREIGN_KEYS = (
    _ForeignKey("products", "parent_ident", "products", "repo"),
    _ForeignKey("products", "prod_num", "product_specs"),
    _ForeignKey("product_attrs", "prod_ident", "products", "repo"),
    _ForeignKey("product_roles", "prod_ident", "products", f"'{codes.INSTALLED}'"),
    _ForeignKey("product_roles", "ref_party_ident", "accounts"),
    _ForeignKey("order_items", "busn_inter_ident", "order_headers", "repo"),
    _ForeignKey(
        "order_items",
        "prod_ident",
        "products",
        f"if(repo = '{codes.CAPTURE}', '{codes.CAPTURE}', '{codes.INSTALLED}')",
    ),
    _ForeignKey("order_attrs", "order_ident", "order_headers", f"'{codes.FULFILMENT}'"),
)

# Codes used by the business rules, by table and column. A trailing * denotes a prefix match.
_FLAGS = (codes.YES, codes.NO)
_TYPE_PREFIXES = tuple(f"{prefix}*" for prefix in codes.ACCOUNT_TYPE_BY_PREFIX)
_EXPECTED_CODES = {
    "products": {
        "status": (codes.ACTIVE, codes.SUSPENDED, codes.INACTIVE),
        "prod_num": (codes.INTERNET_CODE, f"{codes.SUBSCRIPTION_PREFIX}*"),
        "repo": (codes.INSTALLED, codes.CAPTURE),
    },
    "product_attrs": {
        "prod_spec_char_ident": codes.WAVE_ATTRS,
        "val": tuple(f"{prefix}*" for prefix in codes.TECHNOLOGY_BY_PREFIX),
        "repo": (codes.INSTALLED, codes.CAPTURE),
    },
    "product_roles": {"involve_role": (codes.CUSTOMER_ROLE, codes.PAYER_ROLE)},
    "product_specs": {"prod_num": (codes.INTERNET_CODE,)},
    "order_headers": {
        "inter_status": codes.CLOSED_STATUSES,
        "obj_id": (codes.CUSTOMER_ORDER_KIND,),
        "repo": (codes.CAPTURE, codes.FULFILMENT),
    },
    "order_items": {
        "inter_status": codes.CLOSED_STATUSES,
        "actn": (codes.ADD, codes.MODIFY, codes.DELETE),
        "repo": (codes.CAPTURE, codes.FULFILMENT),
    },
    "order_attrs": {"att_name": (codes.CUSTOMER_TYPE_ATTR,), "att_val": _TYPE_PREFIXES},
    "accounts": {"accnt_type_cd": _TYPE_PREFIXES},
    "customer_names": {
        "account_type": (codes.BUSINESS, codes.RESIDENTIAL),
        "repo": (codes.LOCAL, codes.REMOTE),
    },
    "load_acks": {
        "target_table": tuple(TARGETS),
        "attr_name": codes.CHARACTERISTICS,
        "mig_status_flg": (codes.ACCEPTED, codes.REJECTED),
    },
    "whitelist": {"mig_status_flg": _FLAGS},
    "progress": dict.fromkeys(PROGRESS_FLAGS, _FLAGS),
}
# Attribute value columns contain a code only for one specific attribute name.
_CODE_FILTERS = {
    "val": f"prod_spec_char_ident = '{codes.PROFILE_ATTR}'",
    "att_val": f"att_name = '{codes.CUSTOMER_TYPE_ATTR}'",
}

# Columns whose hot keys can skew a join or a wave.
_SKEW_COLUMNS = (
    ("product_attrs", "prod_ident"),
    ("product_roles", "ref_party_ident"),
    ("products", "parent_ident"),
)
_HEAVY_HITTER_THRESHOLD = 0.0075
# With this many counters, counts are overestimated by less than 0.05 percent of all rows.
_HEAVY_HITTER_COUNTERS = 10_000
# 2^14 registers: a standard error of 0.8 percent in 16 KB.
_HLL_BITS = 14


def orphan_references(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count null and orphaned references per foreign key; these rows drop out of joins.

    All foreign keys that reference a table are checked in a single aggregation, without a join.
    """
    sources = Sources(spark, source_dir, settings)
    targets = dict.fromkeys(fk.target for fk in _FOREIGN_KEYS)
    # Include a row for every foreign key, even if both of its tables are empty.
    fk_names = explode(lit([fk.name for fk in _FOREIGN_KEYS])).alias("reference_name")
    counts_df = union_by_name(
        *[_count_references(sources, t) for t in targets],
        spark.range(1).select(fk_names),
    )
    return counts_df.groupBy("reference_name").agg(
        total("rows").alias("row_count"),
        total(when(col("blank"), col("rows"))).alias("null_rows"),
        total(when(col("orphan").isNotNull(), col("rows"))).alias("orphan_rows"),
        count_distinct("orphan").alias("orphan_keys"),
    )


def _count_references(sources: Sources, target: str) -> DataFrame:
    """Count ``rows`` per foreign key and value; ``orphan`` holds values missing from ``target``."""
    foreign_keys = {
        f"link_{i}": fk for i, fk in enumerate(_FOREIGN_KEYS) if fk.target == target
    }
    keys_df = sources.table(target)
    target_repo_expr = "repo" if "repo" in keys_df.columns else "'any'"
    keys_df = keys_df.selectExpr(
        f"{target_repo_expr} AS repo", f"{_PRIMARY_KEYS[target]} AS key", "1 AS found"
    ).dropna()
    reference_dfs = [
        sources.table(fk.table).selectExpr(
            f"{fk.repo or target_repo_expr} AS repo",
            f"{fk.column} AS key",
            f"1 AS {count_col}",
        )
        for count_col, fk in foreign_keys.items()
    ]
    stack_args = ", ".join(
        f"'{fk.name}', {count_col}" for count_col, fk in foreign_keys.items()
    )
    return (
        sum_by_key(["repo", "key"], keys_df, *reference_dfs)
        .selectExpr(
            "key IS NULL AS blank",
            "if(found = 0, key, NULL) AS orphan",
            f"stack({len(foreign_keys)}, {stack_args}) AS (reference_name, rows)",
        )
        .filter("rows > 0")
    )


def duplicate_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate source keys, which cause fan-out in the staged rows.

    ``versions`` is 1 for exact duplicates, which are safe to deduplicate, and higher for
    conflicting rows. Duplicates are rare, so key hashes are counted first and only rows with a
    repeated hash are compared in full. A hash collision only adds a row to that comparison.
    """
    sources = Sources(spark, source_dir, settings)

    def read_keyed_table(table: str) -> DataFrame:
        df = sources.table(table).withColumnRenamed(_PRIMARY_KEYS[table], "key_value")
        return df.filter("key_value IS NOT NULL").withColumn("table_name", lit(table))

    key_cols = ["table_name", "repo", "key_value"]
    hashed_df = union_by_name(*map(read_keyed_table, _PRIMARY_KEYS)).withColumn(
        "key_hash", xxhash64(*key_cols)
    )
    duplicate_hashes_df = materialize(
        find_duplicate_keys(hashed_df, "key_hash").select("key_hash")
    )
    return (
        collapse_duplicates(
            skew_join(hashed_df, duplicate_hashes_df, "key_hash", "left_semi")
        )
        .groupBy(*key_cols)
        .agg(F.sum(COPIES_COL).alias("row_count"), count("*").alias("versions"))
        .filter("row_count > 1")
    )


def misspelt_codes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows per source value that differs from a code only in case or surrounding whitespace.

    The rules use exact matching, so an 'Inactive' product is migrated as if it were live, a
    'Completed' order blocks its subscriber indefinitely, and an 's' ack confirms nothing. Tariffs
    and account types are matched by prefix, so only a misspelt prefix is reported for them.
    """
    sources = Sources(spark, source_dir, settings)

    def profile_code_values(table: str) -> DataFrame:
        codes_by_column = _EXPECTED_CODES[table]
        filters = {name: _CODE_FILTERS.get(name, "true") for name in codes_by_column}
        stack_args = [
            f"'{name}', if({predicate}, {name}, NULL)"
            for name, predicate in filters.items()
        ]
        normalized_values = [
            when(col("column_name") == name, _normalize_code_value(code))
            for name, expected_codes in codes_by_column.items()
            for code in expected_codes
        ]
        return (
            sources.table(table)
            .selectExpr(
                f"stack({len(codes_by_column)}, {', '.join(stack_args)}) AS (column_name, value)"
            )
            .groupBy(lit(table).alias("table_name"), "column_name", "value")
            .agg(
                count("*").alias("row_count"),
                coalesce(*normalized_values).alias("meant"),
            )
        )

    # Materialize first, or predicate pushdown would run the filter on every source row.
    return materialize(
        union_by_name(*map(profile_code_values, _EXPECTED_CODES))
    ).filter("value <> meant")


def _normalize_code_value(code: str) -> Column:
    """Correct the case and whitespace of ``value`` to match ``code``; null for unrelated values."""
    trimmed = regexp_replace("value", r"^\s+|\s+$", "")
    if not code.endswith("*"):
        return when(lower(trimmed) == code.lower(), code)
    prefix = code.removesuffix("*")
    has_misspelt_prefix = lower(trimmed).startswith(prefix.lower()) & ~col(
        "value"
    ).startswith(prefix)
    return when(has_misspelt_prefix, overlay(trimmed, lit(prefix), 1))


def account_type_conflicts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customers whose account type conflicts with the orders that added their products.

    A missing order type is reported as ``absent``, and an unrecognized code as ``unknown``.
    """
    sources = Sources(spark, source_dir, settings)

    def decode_account_type(code_col: str):
        return decode_prefix(code_col, codes.ACCOUNT_TYPE_BY_PREFIX, default="unknown")

    items_df = semi_join(
        orders.get_product_add_items(sources),
        orders.get_fulfilment_orders(sources),
        "order_id",
    )
    customer_orders_df = skew_join(
        items_df.distinct(), sources.owners().dropna().distinct(), "prod_ident"
    )
    order_types_df = sources.order_attributes(codes.CUSTOMER_TYPE_ATTR)
    order_types_df = order_types_df.select(
        "order_id", decode_account_type("att_val").alias("order_type")
    ).distinct()
    counts_df = (
        skew_join(
            customer_orders_df.select("customer_id", "order_id").distinct(),
            order_types_df,
            "order_id",
            "left",
        )
        .fillna({"order_type": "absent"})
        .groupBy("customer_id", "order_type")
        .agg(count("*").alias("order_count"))
    )
    accounts_df = sources.accounts().select(
        "customer_id", decode_account_type("type_code").alias("account_type")
    )
    comparison_df = skew_join(accounts_df.distinct(), counts_df, "customer_id")
    return comparison_df.filter("account_type <> order_type")


def status_order_mismatches(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find internet subscriptions whose status contradicts their latest completed order.

    Either a deleted line is still marked live and would be migrated, or a live line is marked
    inactive and would be skipped.
    """
    sources = Sources(spark, source_dir, settings)
    completed_orders_df = (
        sources.headers(codes.FULFILMENT, inter_status=codes.COMPLETED)
        .dropna(subset="completed_at")
        .groupBy("order_id")
        .agg(F.max("completed_at").alias("completed_at"))
    )
    items_df = sources.items(codes.FULFILMENT, codes.ADD, codes.MODIFY, codes.DELETE)
    history_df = skew_join(items_df, completed_orders_df, "order_id")
    latest_orders_df = max_row_per_key(
        history_df, "prod_ident", ["completed_at", "order_id", "action"]
    )
    statuses_df = sources.products(prod_num=codes.INTERNET_CODE).select(
        "prod_ident", "status"
    )
    return (
        skew_join(statuses_df.dropna().distinct(), latest_orders_df, "prod_ident")
        .filter((col("status") == codes.INACTIVE) != (col("action") == codes.DELETE))
        .selectExpr(
            "prod_ident", "status", "action AS last_action", "order_id", "completed_at"
        )
    )


def approx_attribute_cardinality(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct products and values per attribute in a single scan.

    Only HyperLogLog sketches are shuffled, never the values.
    """

    def estimate_cardinality(column: str):
        return hll_sketch_estimate(hll_sketch_agg(column, _HLL_BITS))

    attributes_df = Sources(spark, source_dir, settings).table("product_attrs")
    return attributes_df.groupBy(
        "repo", col("prod_spec_char_ident").alias("attr_name")
    ).agg(
        count("*").alias("row_count"),
        estimate_cardinality("prod_ident").alias("approx_products"),
        estimate_cardinality("val").alias("approx_values"),
    )


def approx_heavy_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find hot product and customer keys that account for about 1 percent or more of a table's rows.

    A frequent-items sketch finds them in one scan, without counting every key. All values with at
    least 1 percent of the rows are returned, and none with less than 0.5 percent.
    """
    sources = Sources(spark, source_dir, settings)

    def read_key_values(table: str, column: str) -> DataFrame:
        repo = codes.INSTALLED if "repo" in sources.raw(table).columns else None
        df = sources.table(table, repo=repo)
        return df.selectExpr(
            f"'{table}.{column}' AS key_column", f"{column} AS value"
        ).dropna()

    top_k = expr(
        f"approx_top_k(value, {int(2 / _HEAVY_HITTER_THRESHOLD)}, {_HEAVY_HITTER_COUNTERS})"
    )
    return (
        union_by_name(
            *[read_key_values(table, column) for table, column in _SKEW_COLUMNS]
        )
        .groupBy("key_column")
        .agg(count("*").alias("total_rows"), top_k.alias("frequent"))
        .select("key_column", "total_rows", inline("frequent"))
        .filter(col("count") >= _HEAVY_HITTER_THRESHOLD * col("total_rows"))
        .selectExpr(
            "key_column", "item AS key_value", "total_rows", "count AS approx_rows"
        )
    )
