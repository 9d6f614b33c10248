"""Location search extracts: reply items as JSON lines, typed rows, and pull-to-pull deltas.

``search_responses`` holds recorded replies of the search hosts, two pulls of
the same hosts (``fetch_run`` 1 then 2). A reply's items are the elements of
the top-level ``Results`` array of a body that parses as JSON; other bodies
give nothing, whatever their status code.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.json import is_json_object
from sluice.functions.jsontree import canonical, compact, field_kinds, loads, quote_literals
from sluice.operators.audit import error_event_rows
from sluice.operators.relational import computed_once
from sluice.operators.snapshots import SnapshotStore
from sluice.operators.variants import first_problem, typed_value
from sluice.session import ship_library
from sluice.sinks.messages import envelopes, publish
from sluice.sinks.tables import write_table
from sluice.sources.http import HttpClient
from sluice.sources.tables import read_table

_RESULTS = T.StructType([T.StructField("Results", T.ArrayType(T.StringType()))])


def reply_items(responses: DataFrame, field: str = "Results") -> DataFrame:
    """``response_id, fetch_run, position, item``: one row per element of a reply's ``field``
    array, the element as JSON text (repeats kept, 0-based position). Only a body that is one JSON
    object has items; the reader behind ``from_json`` would also take one with other text around it."""
    schema = T.StructType([T.StructField(field, T.ArrayType(T.StringType()))])
    parsed = responses.select("response_id", "fetch_run",
                              F.when(is_json_object(F.col("body")), F.from_json("body", schema)).alias("b"))
    return parsed.select("response_id", "fetch_run", F.posexplode(F.col("b")[field]).alias("position", "item")) \
        .withColumn("position", F.col("position").cast("bigint"))


def items(spark: SparkSession, data_dir: str, fetch_run: int | None = None) -> DataFrame:
    ship_library(spark)
    responses = read_table(spark, data_dir, "search_responses")
    if fetch_run is not None:
        responses = responses.where(F.col("fetch_run") == fetch_run)
    return reply_items(responses)


# -------------------------------------------------------- JSON lines output

def _kinds_batches(batches):
    for pdf in batches:
        pairs = set()
        for text in pdf["item"]:
            value = loads(text)
            if isinstance(value, dict):
                field_kinds(value, "", pairs)
        yield pd.DataFrame(sorted(pairs), columns=["path", "kind"])


def null_text_paths(item_rows: DataFrame) -> frozenset:
    """Field paths whose non-null values, across all items, are only strings or booleans
    (or that are always null).

    Each task reports its distinct (path, kind) pairs; Spark reduces them per
    path, and only the qualifying paths - as many as the records have fields,
    not rows - reach the driver.
    """
    ship_library(item_rows.sparkSession)
    kinds = item_rows.select("item").mapInPandas(_kinds_batches, "path string, kind string")
    per_path = kinds.groupBy("path").agg(F.collect_set("kind").alias("kinds"))
    ok = per_path.where(F.forall("kinds", lambda k: k.isin("str", "bool", "null")))
    return frozenset(r["path"] for r in ok.select("path").collect())


def quoted_records(item_rows: DataFrame) -> DataFrame:
    """``response_id, position, record``: each item with boolean and null literals quoted as text."""
    paths = null_text_paths(item_rows)

    def rewrite(batches):
        for pdf in batches:
            values = ((t, loads(t)) for t in pdf["item"])
            records = [compact(quote_literals(v, paths)) if isinstance(v, dict) else t for t, v in values]
            yield pd.DataFrame({"response_id": pdf["response_id"], "position": pdf["position"],
                                "record": records})

    return item_rows.select("response_id", "position", "item").mapInPandas(
        rewrite, "response_id string, position bigint, record string")


def extract_results_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quoted JSON record per result item of every reply."""
    return quoted_records(items(spark, data_dir))


def write_ndjson(records: DataFrame, path: str) -> None:
    """Write the records as newline-delimited JSON text (null fields are kept as written)."""
    records.select("record").write.mode("overwrite").text(path)


# ------------------------------------------------------------ typed records

LOCATION_TYPES = ("Clinic", "Hospital", "Lab", "Urgent Care")
LOCATION_SHAPE = {
    "LocationId": "bigint", "FacilityName": "string", "LocationType": LOCATION_TYPES, "Address": {
        "Line1": "string", "Line2": "string", "City": "string", "StateCode": "string", "Zip": "string",
        "Verified": "boolean"},
    "Phone": "string", "Fax": "string", "AcceptingNewPatients": "boolean", "OpenWeekends": "boolean",
    "DistanceMiles": "double", "Services": "strings", "Notes": "string",
    "Hours": {"Mon": "string", "Sat": "string", "Open24": "boolean"}, "Rating": "double",
}
LOCATION_SCHEMA = (
    "LocationId bigint, FacilityName string, LocationType string, Address struct<Line1:string,Line2:string,"
    "City:string,StateCode:string,Zip:string,Verified:boolean>, Phone string, Fax string, "
    "AcceptingNewPatients boolean, OpenWeekends boolean, DistanceMiles double, Services array<string>, "
    "Notes string, Hours struct<Mon:string,Sat:string,Open24:boolean>, Rating double")


def typed_rows(item_rows: DataFrame, shape: dict, ddl: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, bad rows with reason) for JSON items under a declared shape and the same schema.

    Names are matched case-insensitively and unknown fields are errors at any depth. Text that isn't
    JSON and an object that has a field twice are bad rows too.
    """
    parsed = item_rows.select("response_id", "position", "item", F.try_parse_json("item").alias("record"))
    checked = computed_once(parsed.withColumn("reason", F.when(F.col("record").isNull(), F.lit("item is not valid JSON"))
                                              .otherwise(first_problem(F.col("record"), shape))))
    good = checked.where(F.col("reason").isNull()).select(
        "response_id", "position", typed_value(F.col("record"), T.StructType.fromDDL(ddl)).alias("r")).select(
        "response_id", "position", "r.*")
    bad = checked.where(F.col("reason").isNotNull()).select("response_id", "position", "item", "reason")
    return good, bad


def typed_locations(item_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed location rows, bad rows with reason)."""
    return typed_rows(item_rows, LOCATION_SHAPE, LOCATION_SCHEMA)


def rows_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result items converted to typed location rows; items that do not fit are left out."""
    return typed_locations(items(spark, data_dir))[0]


# ------------------------------------------------------------------- deltas

def _canonical_batches(batches):
    for pdf in batches:
        canon, lid, name = [], [], []
        for t in pdf["item"]:
            v = loads(t)
            canon.append(canonical(v))
            d = v if isinstance(v, dict) else {}
            i = d.get("LocationId")
            lid.append(i if isinstance(i, int) and not isinstance(i, bool) else None)
            n = d.get("FacilityName")
            name.append(n if isinstance(n, str) else None)
        out = pd.DataFrame({"canon": canon, "LocationId": pd.array(lid, dtype="Int64"), "FacilityName": name})
        if "_cur" in pdf:
            out["_cur"] = pdf["_cur"].to_numpy()
        yield out


def canonical_records(item_rows: DataFrame) -> DataFrame:
    """``canon, LocationId, FacilityName`` per item; ``canon`` is the comparable text of the record."""
    ship_library(item_rows.sparkSession)
    return item_rows.select("item").mapInPandas(
        _canonical_batches, "canon string, LocationId bigint, FacilityName string")


def record_delta(current_items: DataFrame, previous_items: DataFrame) -> DataFrame:
    """Distinct current records equal to no previous record (fields by name, literals as text)."""
    tagged = (current_items.select("item", F.lit(True).alias("_cur"))
              .unionByName(previous_items.select("item", F.lit(False).alias("_cur"))))
    return tagged_record_delta(tagged)


def tagged_record_delta(tagged_items: DataFrame) -> DataFrame:
    """The delta for one frame of ``item, _cur`` rows holding both pulls (usually one scan).

    Records are grouped once by a SHA-256 digest of their comparable text, so
    one shuffle of digests (not whole records) decides the delta.
    """
    ship_library(tagged_items.sparkSession)
    tagged = tagged_items.select("item", "_cur").mapInPandas(
        _canonical_batches, "canon string, LocationId bigint, FacilityName string, _cur boolean")
    flags = tagged.groupBy(F.sha2("canon", 256).alias("_digest")).agg(
        F.bool_or("_cur").alias("_in_cur"), F.bool_or(~F.col("_cur")).alias("_in_prev"),
        F.max(F.when(F.col("_cur"), F.col("LocationId"))).alias("LocationId"),
        F.max(F.when(F.col("_cur"), F.col("FacilityName"))).alias("FacilityName"))
    return flags.where(F.col("_in_cur") & ~F.col("_in_prev")).select("_digest", "LocationId", "FacilityName")


def location_extract_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations of pull 2 that are new or changed since pull 1 (both pulls in one scan)."""
    both = items(spark, data_dir).where(F.col("fetch_run").isin(1, 2))
    delta = tagged_record_delta(both.select("item", (F.col("fetch_run") == 2).alias("_cur")))
    return delta.select("LocationId", "FacilityName")


PAGE_SIZE = 6000  # the largest that the hosts allow


def search_client(timeout: float = 30.0):
    """A client that POSTs search requests as JSON."""
    return HttpClient(timeout=timeout, method="POST", headers={"Content-Type": "application/json"})


def _host_pages(client, host: str, path: str, search: dict, page_size: int):
    """``host, page, status_code, body`` per page, until the host's ``TotalCount`` is reached or a
    reply brings no results."""
    page, received = 1, 0
    while True:
        request = {**search, "page": page, "pageSize": page_size}
        status, body = client.fetch(f"https://{host}{path}", json.dumps(request).encode())
        yield host, page, status, body
        try:
            reply = json.loads(body)
            results, total = reply["Results"], reply["TotalCount"]
            received += len(results)
            if not results or received >= total:
                return
        except (ValueError, KeyError, TypeError):  # an error reply: there is nothing to go on from
            return
        page += 1


def search_hosts(hosts: DataFrame, client_of, search: dict | None = None, page_size: int = PAGE_SIZE,
                 path: str = "/api/locations/search", fetch_run: int = 1) -> DataFrame:
    """All pages that the hosts (``host`` and any further columns) give for a search; ``response_id, fetch_run,
    host, status_code, body`` rows.

    ``search`` is the filter, such as ``stateCode`` and ``locationType``; it is sent with the page and the page
    size in each request's JSON body. ``client_of`` makes the client of a host from its row. The calls
    run in ``mapInPandas``, so many hosts are searched in parallel, a task holds one page at a time, and
    no reply passes through the driver. Feed the result to ``reply_items``.
    """
    ship_library(hosts.sparkSession)

    def call(batches):
        for pdf in batches:
            for row in pdf.to_dict("records"):
                for reply in _host_pages(client_of(row), row["host"], path, search or {}, page_size):
                    yield pd.DataFrame([reply], columns=["host", "page", "status_code", "body"]).astype({"status_code": "Int32"})

    replies = hosts.mapInPandas(call, "host string, page long, status_code int, body string")
    return replies.select(F.sha2(F.concat_ws("/", F.lit(str(fetch_run)), "host", F.col("page").cast("string")), 256).alias("response_id"),
                          F.lit(fetch_run).cast("bigint").alias("fetch_run"),
                          "host", "status_code", "body")


def http_extract(spark: SparkSession, hosts: str, make_client=None, search: dict | None = None, **options) -> DataFrame:
    """``search_hosts`` for a comma list of hosts, each pulled in a task of its own."""
    make_client = make_client or search_client
    names = [h.strip() for h in hosts.split(",") if h.strip()]
    # An explicit count of partitions is kept as is.
    host_rows = spark.createDataFrame([(h,) for h in names], "host string").repartition(max(len(names), 1))
    return search_hosts(host_rows, lambda row: make_client(), search, **options)


class RecordedHost:
    """Answers searches from the reply that a host once gave, for searching a stored pull again."""

    def __init__(self, body: str):
        try:
            results = json.loads(body)["Results"]
        except (ValueError, KeyError, TypeError):
            results = None
        self.locations = [r for r in results if isinstance(r, dict)] if isinstance(results, list) else []

    def fetch(self, url: str, body: bytes) -> tuple[int, str]:
        search = json.loads(body)
        hits = [r for r in self.locations if self._fits(r, search)]
        first = (search["page"] - 1) * search["pageSize"]
        return 200, json.dumps({"Page": search["page"], "PageSize": search["pageSize"], "TotalCount": len(hits),
                                "Results": hits[first:first + search["pageSize"]]})

    @staticmethod
    def _fits(location: dict, search: dict) -> bool:
        address = location.get("Address")
        held = {"stateCode": address.get("StateCode") if isinstance(address, dict) else None, "locationType": location.get("LocationType")}
        return all(not search.get(name) or value == search[name] for name, value in held.items())


def filtered_location_search(spark: SparkSession, data_dir: str, state: str = "IN", location_type: str = "Clinic",
                             page_size: int = PAGE_SIZE) -> DataFrame:
    """Locations of one state and type from every host of the second recorded pull."""
    recorded = read_table(spark, data_dir, "search_responses").where("fetch_run = 2").select("host", "body")
    found = search_hosts(recorded, lambda row: RecordedHost(row["body"]), {"stateCode": state, "locationType": location_type}, page_size)
    hit = F.from_json("item", "LocationId bigint, FacilityName string, LocationType string, Address struct<StateCode:string>").alias("hit")
    named = found.select(F.col("host").alias("response_id"), "fetch_run", "body")
    return reply_items(named).select(F.col("response_id").alias("host"), hit).select(
        "host", "hit.LocationId", "hit.FacilityName", "hit.LocationType", F.col("hit.Address.StateCode").alias("StateCode"))


def run_filtered_location_search(spark: SparkSession, data_dir: str, table: str, **search) -> None:
    """Load the hits of a search into a table."""
    write_table(filtered_location_search(spark, data_dir, **search), table, mode="overwrite")


FILTERED_LOCATION_SEARCH_SQL = """
SELECT host, CAST(item->>'LocationId' AS BIGINT) AS LocationId, item->>'FacilityName' AS FacilityName,
  item->>'LocationType' AS LocationType, item->'Address'->>'StateCode' AS StateCode
FROM (SELECT host, unnest(CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$.Results') AS JSON[])) AS item
      FROM search_responses WHERE fetch_run = 2)
WHERE (item->>'LocationType') = 'Clinic' AND (item->'Address'->>'StateCode') = 'IN'
"""


def run_location_extract_delta(spark: SparkSession, current_items: DataFrame, store_root: str,
                               table: str, topic_path: str, batch_id: str) -> int:
    """Rotate, load and publish one pull.

    The quoted JSON lines of the pull are written as a new extract version, the table is
    replaced from it with an inferred schema, and every record that is new or changed against
    the version that an earlier batch published last is published. A run that was stopped can
    be repeated under its ``batch_id``: it compares with the same version again.
    """
    store = SnapshotStore(spark, store_root, None, fmt="text")
    version = store.commit(quoted_records(current_items).select("record"))
    write_table(spark.read.json(version), table, mode="overwrite")
    current = store.read().select(F.col("value").alias("item"))
    before = store.published_before(batch_id)
    previous = spark.read.text(before).toDF("item") if before else spark.createDataFrame([], "item string")
    delta = record_delta(current, previous)
    records = canonical_records(current).withColumn("_digest", F.sha2("canon", 256))
    rows = records.join(delta.select("_digest"), "_digest", "left_semi").dropDuplicates(["_digest"])
    publish(envelopes(rows, F.col("canon")), topic_path, batch_id)
    store.mark_published(version, batch_id)
    return spark.read.parquet(topic_path).where(F.col("batch") == batch_id).count()


def run_rows_to_typed(spark: SparkSession, data_dir: str, table: str, bad_rows: str) -> None:
    """Write the typed rows to a table and the rejected items, with their reason, to a bad-rows output."""
    good, bad = typed_locations(items(spark, data_dir))
    write_table(good, table, mode="overwrite")
    write_table(bad, bad_rows, mode="overwrite")


def run_extract_results_ndjson(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write every reply item as one quoted JSON line."""
    write_ndjson(extract_results_ndjson(spark, data_dir), path)


def pull_errors(responses: DataFrame, run_id: str) -> DataFrame:
    """Error events for replies that give no items: bodies that are not JSON or have no Results array."""
    parsed = responses.withColumn("_b", F.when(is_json_object(F.col("body")), F.from_json("body", _RESULTS)))
    failed = parsed.where(F.col("_b").isNull() | F.col("_b.Results").isNull())
    return error_event_rows(failed, run_id, F.col("response_id"), F.col("requested_at"), "http_extract",
                            F.lit("no_results"), F.concat(F.lit("reply from "), F.col("host"),
                                                          F.lit(" with status "), F.col("status_code").cast("string"),
                                                          F.lit(" has no Results array")),
                            F.col("body"))
