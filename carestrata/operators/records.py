"""Filter health records and join them to their parent and child tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from carestrata.operators.joins import lookup_join, union_all
from carestrata.operators.ordering import with_rank
from carestrata.operators.sizing import materialize_if_large
from carestrata.schema import CUSTOMERS, Table

CLINICAL_NOTE = "clinical_note"

_FEATURE_LIST_FIELDS = ("feature_id", "feature_type", "feature_name", "feature_value")


def clinical_notes(records: DataFrame) -> DataFrame:
    return records.filter(col("data_type") == CLINICAL_NOTE)


def filter_by_primary_key(
    df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `table` with the given primary keys. The filter is pushed down to the file scan."""
    return df.filter(col(table.key).isin(list(keys)))


def filter_by_collection_date(
    records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return records collected from `start_date` to `end_date`, inclusive. Null dates are excluded."""
    return records.filter(col("collection_date").between(start_date, end_date))


def filter_by_customers(
    records: DataFrame, customers: DataFrame, customer_ids: Sequence[str]
) -> DataFrame:
    """Return all records for the `customer_ids` that exist in `customers`."""
    # At most one row per requested id is broadcast.
    existing_ids = filter_by_primary_key(customers, CUSTOMERS, customer_ids).select(
        "customer_id"
    )
    return records.join(broadcast(existing_ids), "customer_id", "left_semi")


def count_by_customer(records: DataFrame) -> DataFrame:
    return records.groupBy("customer_id").agg(count("*").alias("record_count"))


def activity(customers: DataFrame, records: DataFrame) -> DataFrame:
    """Return each customer's status, record and note counts, total file size, and first and last collection dates."""
    record_stats = records.groupBy("customer_id").agg(
        count("*").alias("record_count"),
        count_if(col("data_type") == CLINICAL_NOTE).alias("note_count"),
        F.sum("file_size_kb").alias("total_kb"),
        F.min("collection_date").alias("first_date"),
        F.max("collection_date").alias("last_date"),
    )
    statuses = customers.select("customer_id", "status")
    return statuses.join(record_stats, "customer_id", "left").fillna(
        {"record_count": 0, "note_count": 0}
    )


def get_latest_per_customer(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each customer. Null dates count as oldest, and the highest id breaks ties.

    Uses an aggregate rather than a window, so skewed customers are partially aggregated before the shuffle.
    """
    latest = F.max(struct("collection_date", "health_data_id", *columns)).alias(
        "newest"
    )
    return records.groupBy("customer_id").agg(latest).select("customer_id", "newest.*")


def join_customer_and_source(
    records: DataFrame, customers: DataFrame, sources: DataFrame
) -> DataFrame:
    """Add the customer name, customer status and source name to each record, or null if unmatched."""
    customer_details = customers.selectExpr(
        "customer_id", "first_name", "last_name", "status AS customer_status"
    )
    with_source = lookup_join(
        records, sources.select("source_id", "source_name"), ["source_id"], "left"
    )
    return lookup_join(with_source, customer_details, ["customer_id"], "left")


def join_features(records: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join features to their records, returning one row per matched feature."""
    return lookup_join(features, records, ["health_data_id"])


def left_join_features(records: DataFrame, features: DataFrame) -> DataFrame:
    """Left join records to features. A record without features gets one row with null feature columns."""
    return join_features(records, features).unionByName(
        find_records_without_features(records, features), allowMissingColumns=True
    )


def find_records_without_features(records: DataFrame, features: DataFrame) -> DataFrame:
    """Return records that no feature references. Join keys are deduplicated before the anti join."""
    return records.join(
        features.select("health_data_id").distinct(), "health_data_id", "left_anti"
    )


def with_feature_count(records: DataFrame, features: DataFrame) -> DataFrame:
    counts = features.groupBy("health_data_id").agg(count("*").alias("feature_count"))
    return records.join(counts, "health_data_id", "left").fillna({"feature_count": 0})


def with_feature_list(records: DataFrame, features: DataFrame) -> DataFrame:
    """Add each record's features as an array sorted by id, along with the feature count.

    Features are filtered with a semi join before aggregation, so a record with an unbounded number
    of them, such as a monitor feed, is only collected into an array if it is in `records`.
    """
    matched_features = lookup_join(
        features.select(
            "health_data_id", struct(*_FEATURE_LIST_FIELDS).alias("feature")
        ),
        records.select("health_data_id"),
        ["health_data_id"],
        "left_semi",
    )
    feature_lists = matched_features.groupBy("health_data_id").agg(
        sort_array(collect_list("feature")).alias("features")
    )
    features_or_empty = coalesce("features", array())
    return records.join(feature_lists, "health_data_id", "left").select(
        *records.columns,
        size(features_or_empty).cast("bigint").alias("feature_count"),
        features_or_empty.alias("features"),
    )


def with_related_rows(
    customers: DataFrame,
    records: DataFrame,
    contracts: DataFrame,
    memberships: DataFrame,
) -> DataFrame:
    """Return each customer's record count, latest collection date, contract ids and account ids.

    Each child table is aggregated to one row per customer first to avoid join fan-out.
    """
    customer_keys = customers.select("customer_id")
    record_stats = records.groupBy("customer_id").agg(
        count("*").alias("record_count"),
        F.max("collection_date").alias("last_collection_date"),
    )

    def collect_ids(child_df: DataFrame, column: str) -> DataFrame:
        matched = lookup_join(
            child_df.select("customer_id", column), customer_keys, ["customer_id"]
        )
        ids = sort_array(collect_set(column)).alias(f"{column}s")
        return matched.groupBy("customer_id").agg(ids)

    return (
        customer_keys.join(record_stats, "customer_id", "left")
        .join(collect_ids(contracts, "contract_id"), "customer_id", "left")
        .join(collect_ids(memberships, "account_id"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(record_count, 0) AS record_count",
            "last_collection_date",
            "coalesce(contract_ids, array()) AS contract_ids",
            "coalesce(account_ids, array()) AS account_ids",
        )
    )


def paginate_features(
    records: DataFrame, features: DataFrame, page_size: int
) -> DataFrame:
    """Paginate each record's features. Unlike `with_feature_list`, this scales to any number per record."""
    items = features.select(
        "health_data_id", struct(*_FEATURE_LIST_FIELDS).alias("item")
    )
    pages = paginate(records, items, ["health_data_id"], page_size)
    return pages.withColumnsRenamed(
        {"items": "features", "item_count": "feature_count"}
    )


def paginate_related_ids(
    customers: DataFrame,
    records: DataFrame,
    contracts: DataFrame,
    memberships: DataFrame,
    page_size: int,
) -> DataFrame:
    """Paginate each customer's distinct record, contract and account ids, separately for each `link` type."""
    links = {
        "records": records.select("customer_id", "health_data_id"),
        "contracts": contracts.select("customer_id", "contract_id").distinct(),
        "accounts": memberships.select("customer_id", "account_id").distinct(),
    }
    items = union_all(
        ids.toDF("customer_id", "item").withColumn("link", lit(link))
        for link, ids in links.items()
    )
    parents = customers.select("customer_id", explode(lit(list(links))).alias("link"))
    pages = paginate(parents, items.dropna(), ["customer_id", "link"], page_size)
    return pages.withColumnsRenamed({"items": "ids", "item_count": "id_count"})


def paginate(
    parents: DataFrame, items: DataFrame, keys: Sequence[str], page_size: int
) -> DataFrame:
    """Join each parent on `keys` to its `item` values, which must be distinct, sorted and split into pages.

    Adds a 1-based `page_number`, that page's `items`, and the parent's `item_count` and `page_count`. A
    parent without items gets one empty page. Items are ranked across tasks and grouped by page, so the
    pages of a skewed key are built in parallel.
    """
    keys = list(keys)
    counts = items.groupBy(keys).agg(count("*").alias("item_count"))
    parents_with_counts = materialize_if_large(
        parents.join(counts, keys, "left").fillna({"item_count": 0})
    )
    pages = (
        with_rank(items, keys, ["item"], "place")
        .groupBy(*keys, expr(f"int(place DIV {page_size} + 1) AS page_number"))
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    empty_pages = parents_with_counts.filter("item_count = 0").withColumns(
        {"page_number": lit(1), "items": array()}
    )
    all_pages = lookup_join(
        materialize_if_large(pages), parents_with_counts, keys
    ).unionByName(empty_pages)
    return all_pages.withColumn(
        "page_count", expr(f"int((greatest(item_count, 1) - 1) DIV {page_size} + 1)")
    )
