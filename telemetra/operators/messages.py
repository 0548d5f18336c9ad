"""Messages on the sensor topic: decode, route to families, validate, flatten and document.

One pass over the topic computes everything ingest needs for every message (`stage_messages`):
the parsed envelope, which families claim it, and for each claiming family either a reading row
and its document or the reason it was rejected.  Routing is not exclusive; one message may be
stored by several families.  Nothing is deduplicated: a replayed message is stored once per
delivery, and each row keeps the message's topic position as a stable identity.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.families import FAMILIES, Family
from telemetra.functions import json_values as J
from telemetra.functions.times import iso_epoch_seconds, now_epoch, now_iso, resolve_now

POSITION = ["topic_partition", "msg_offset"]

# The number of a message's topic partition in a store, where the messages have been given one.
SOURCE = "source"


def _position(staged: DataFrame) -> list[Column]:
    """The columns that tell messages apart, as every output keeps them."""
    return [F.col(c) for c in (*POSITION, SOURCE) if c in staged.columns]


# Reasons for messages no family can use.
_EMPTY = "empty value"
_BAD_UTF8 = "invalid UTF-8"
_BAD_JSON = "not a single JSON object"
_BAD_PAYLOAD = "object member is not a JSON object"


def decode_messages(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every message with `msg`, its parsed JSON object (null when unusable), `problem` and the columns `carry`."""
    J.allow_duplicate_keys(messages.sparkSession)
    text = J.decode_utf8(F.col("value"))
    msg, marked = J.parse_json_object_marked(F.col("_text"), F.col("_first"))
    problem = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit(_EMPTY))
               .when(F.col("_text").isNull(), F.lit(_BAD_UTF8))
               .when(F.col("msg").isNull(), F.lit(_BAD_JSON)))
    return (messages.select(*POSITION, *carry, "value").withColumn("_text", text)
            .withColumn("_first", J.parse_alone(F.col("_text")))
            .withColumn("msg", msg).withColumn("_marked", F.coalesce(marked, F.lit(False)))
            .withColumn("problem", problem).drop("_text", "_first", "value"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages holding one JSON object, with their top-level and payload keys, sorted."""
    top = F.try_variant_get("msg", "$", "map<string,variant>")
    obj = F.try_variant_get("msg", "$.object", "map<string,variant>")
    return _rows_where(decode_messages(messages), F.col("msg").isNotNull(), [
        *[F.col(c) for c in POSITION], F.sort_array(F.map_keys(top)).alias("top_keys"), F.sort_array(F.map_keys(obj)).alias("object_keys")])


def payload_keys() -> list[str]:
    """Every payload key some family routes on or stores."""
    keys: list[str] = []
    for fam in FAMILIES:
        keys += list(fam.route_keys) + [f.key for f in fam.fields]
    return list(dict.fromkeys(keys))


# Envelope leaves: (column suffix, container, key).
def _leaves() -> list[tuple[str, str, str]]:
    leaves = [("time", "_top", "time"), ("deviceName", "_dev", "deviceName"), ("tenantName", "_dev", "tenantName"),
              ("Address", "_tags", "Address"), ("Location", "_tags", "Location")]
    leaves += [(f"object_{k}", "_obj", k) for k in payload_keys()]
    return leaves


def _struct_of_variants(keys: list[str]) -> str:
    return "struct<" + ",".join(f"`{k}`:variant" for k in keys) + ">"


def with_envelope(decoded: DataFrame) -> DataFrame:
    """Add the envelope as columns: per leaf its JSON text `_j_*` (null when absent) and, for JSON
    strings, the string `_s_*`; plus whether deviceInfo, tags and object are present and objects.

    Each nesting level is cast once to a struct of variants, which keeps absent (SQL NULL) apart
    from JSON null and yields NULL for a non-object.  Each value is serialised once; everything
    later is a string test on these columns, which keeps generated code small.
    """
    top = F.try_variant_get(F.col("msg"), "$", _struct_of_variants(["time", "deviceInfo", "object"]))
    lvl1 = decoded.select("*", top.alias("_top"))
    lvl2 = lvl1.select("*", F.try_variant_get(F.col("_top.deviceInfo"), "$",
                                              _struct_of_variants(["deviceName", "tenantName", "tags"])).alias("_dev"),
                       F.try_variant_get(F.col("_top.object"), "$", _struct_of_variants(payload_keys())).alias("_obj"))
    lvl3 = lvl2.select("*", F.try_variant_get(F.col("_dev.tags"), "$",
                                              _struct_of_variants(["Address", "Location"])).alias("_tags"))
    cols = [F.col(c) for c in decoded.columns]
    cols += [
        F.col("_top.deviceInfo").isNotNull().alias("_dev_present"), F.col("_dev").isNotNull().alias("_dev_obj"),
        F.col("_dev.tags").isNotNull().alias("_tags_present"), F.col("_tags").isNotNull().alias("_tags_obj"),
        F.col("_top.object").isNotNull().alias("_obj_present"), F.col("_obj").isNotNull().alias("_obj_obj"),
        F.col("_top.object").alias("_object"),
    ]
    for name, container, key in _leaves():
        v = F.col(f"{container}.`{key}`")
        js = J.json_text(v, F.col("_marked"))
        plain = F.substring(js, F.lit(2), F.length(js) - 2)
        infinite = J.js_is_nonfinite(js, F.col("_marked"))
        string = F.when(infinite, F.concat(F.lit("\0"), F.substring(js, 8, 16).substr(F.lit(1), F.length(js) - 8))).when(
            J.js_is_string(js), F.when(F.contains(js, F.lit("\\")), J.as_string(v)).otherwise(plain))
        cols += [js.alias(f"_j_{name}"), string.alias(f"_s_{name}")]
    return lvl3.select(*cols)


def _leaf_name(path: str) -> str:
    """Leaf column suffix for an envelope path such as $.deviceInfo.tags.Address or $.object.co2."""
    parts = path.replace("$.", "").split(".")
    return "object_" + parts[1] if parts[0] == "object" else parts[-1]


def _at(path: str) -> Column:
    """JSON text of the value at `path` (null when absent)."""
    return F.col(f"_j_{_leaf_name(path)}")


def _str_at(path: str) -> Column:
    """String value at `path` when it is a JSON string, else null."""
    return F.col(f"_s_{_leaf_name(path)}")


def _text_at(path: str) -> Column:
    """String value at `path`; null for everything else, a bare NaN or Infinity too."""
    return F.when(~J.js_is_nonfinite(_at(path), F.col("_marked")), _str_at(path))


def claims(family: Family, msg: Column | None = None) -> Column:
    """Whether `family` claims a parsed message: one of its payload keys, or its name prefix.

    Over a staged frame by default; with `msg`, straight from the parsed message.
    """
    if msg is not None:
        present = [J.get(msg, f"$.object.{k}").isNotNull() for k in family.route_keys]
    else:
        present = [_at(f"$.object.{k}").isNotNull() for k in family.route_keys]
    cond = present[0]
    for c in present[1:]:
        cond = cond | c
    if family.route_name_prefix:
        path = f"$.deviceInfo.{family.identity_key}"
        name = J.string_or_null(J.get(msg, path)) if msg is not None else _str_at(path)
        cond = cond | F.startswith(F.upper(name), F.lit(family.route_name_prefix))
    return F.coalesce(cond, F.lit(False))


def route(messages: DataFrame, family: Family) -> DataFrame:
    """Positions of the messages a family claims; other families may claim them too."""
    claimed = F.col("msg").isNotNull() & claims(family, F.col("msg"))
    return _rows_where(decode_messages(messages), claimed, [F.col(c) for c in POSITION])


def stage_messages(messages: DataFrame, now: dt.datetime | None = None, batch_id: int = 0,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per message with what every ingest output is computed from.

    Columns: the position; those named in `carry`, as they are; `problem` (why no family can use the message, else null); the
    envelope columns of `with_envelope`; a claim flag `<code>_claim` per family; the event time
    parsed once (`_time_epoch`, null when absent or not ISO-8601); and the job's clock `_now`
    (epoch seconds) and `_batch_id`.  The per-family reading, reason and document
    expressions are evaluated by the outputs that need them (`readings`, `documents`,
    `rejects`, ...), so each output's projection stays small.
    """
    now = resolve_now(now)
    decoded = decode_messages(messages, carry)
    env = with_envelope(decoded)
    payload_bad = F.col("_obj_present") & ~F.col("_obj_obj")
    problem = F.coalesce(F.col("problem"), F.when(payload_bad, F.lit(_BAD_PAYLOAD)))
    claim_cols = [(F.col("msg").isNotNull() & claims(fam)).alias(f"{fam.code}_claim") for fam in FAMILIES]
    keep = [c for c in env.columns if c not in ("problem", "msg")]
    return env.select(*keep, problem.alias("problem"), F.col("msg").isNotNull().alias("_parsed"), *claim_cols,
                      iso_epoch_seconds(_str_at("$.time")).alias("_time_epoch"),
                      F.lit(now_epoch(now)).cast("long").alias("_now"), F.lit(now_iso(now)).alias("_now_iso"),
                      F.lit(batch_id).cast("long").alias("_batch_id"))


def _time_value() -> tuple[Column, Column]:
    """(stored time, time is invalid) for a message's `time` member."""
    t = _at("$.time")
    seconds = F.col("_time_epoch")
    stored = (F.when(t.isNull(), F.col("_now"))
              .when(J.js_is_null(t), F.lit(None).cast("long"))
              .otherwise(seconds))
    invalid = t.isNotNull() & ~J.js_is_null(t) & seconds.isNull()
    return F.timestamp_seconds(stored), invalid


def _paths(family: Family) -> dict[str, str]:
    paths = {
        family.identity: f"$.deviceInfo.{family.identity_key}",
        "Address": "$.deviceInfo.tags.Address",
        "Location": "$.deviceInfo.tags.Location",
    }
    for f in family.fields:
        paths[f.name] = f"$.object.{f.key}"
    return paths


def family_text(family: Family) -> dict[str, Column]:
    """The stored columns of a family's reading, over a staged frame."""
    paths = _paths(family)
    absent = {family.identity: "", "Address": "", "Location": ""}
    absent.update({f.name: f.absent for f in family.fields})
    marked = F.col("_marked")
    text = {c: J.js_stored_text(_at(p), _str_at(p), absent[c], marked) for c, p in paths.items()}
    if family.upper_identity:
        text[family.identity] = F.upper(text[family.identity])
    text["time"] = _time_value()[0]
    return text


def family_reason(family: Family) -> Column:
    """Why a family rejects a message it claims; null when the reading is stored."""
    paths = _paths(family)
    text = family_text(family)
    held = [J.holds_value(text[c]) for c in family.required]
    value_ok = held[0]
    for h in held[1:]:
        value_ok = (value_ok & h) if family.require_all else (value_ok | h)
    nonfinite = F.lit(False)
    checked = family.nonfinite_checked or tuple(paths)
    for c in checked:
        nonfinite = nonfinite | F.coalesce(J.js_is_nonfinite(_at(paths[c]), F.col("_marked")), F.lit(False))
    ident = _at(paths[family.identity])
    reason = F.when(F.col("_dev_present") & ~F.col("_dev_obj"), F.lit("deviceInfo is not an object"))
    reason = reason.when(F.col("_tags_present") & ~F.col("_tags_obj"), F.lit("tags is not an object"))
    if family.identity_required_text:
        reason = reason.when(ident.isNotNull() & ~J.js_is_string(ident),
                             F.lit(f"{family.identity_key} is null or not text"))
    reason = reason.when(_time_value()[1], F.lit("time is not ISO-8601 text"))
    reason = reason.when(nonfinite, F.lit("bare NaN or Infinity in a stored field"))
    what = " and ".join(family.required) if family.require_all else ", ".join(family.required)
    return reason.when(~value_ok, F.lit(("missing value in " if family.require_all else "no value in any of ") + what))


def _member(name: str, js: Column) -> Column:
    """`"name":<json>` when `js` is set, else null (left out by concat_ws)."""
    return F.concat(F.lit(json.dumps(name) + ":"), js)


def family_document(family: Family) -> Column:
    """The sparse document of a reading as JSON text; values keep their JSON type."""
    paths = _paths(family)
    text = family_text(family)
    members = [F.lit('"family":' + json.dumps(family.code)),
               _member("time", F.coalesce(_at("$.time"), J.json_string_text(F.col("_now_iso")))),
               _member("batch_id", F.col("_batch_id").cast("string"))]
    for name in (family.identity, "Address", "Location") + family.doc_fields:
        js = _at(paths[name])
        if family.doc_rule == "truthy":
            keep = J.js_is_truthy(js)
        elif family.doc_rule == "nonempty_text":
            keep = J.js_is_string(js) & (js != F.lit('""'))
            if name == family.identity and family.upper_identity:
                js = J.json_string_text(F.upper(_str_at(paths[name])))
        else:
            keep = js.isNotNull() & ~J.js_is_null(js) & (js != F.lit('""'))
        members.append(F.when(keep, _member(name, js)))
    for name in family.doc_metrics:
        members.append(F.when(J.holds_value(text[name]), _member(name, _at(paths[name]))))
    doc = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    return F.when(F.col("_marked"), J.restore_nonfinite(doc)).otherwise(doc)


def with_decisions(staged: DataFrame) -> DataFrame:
    """Staged rows with each family's decision, to be stored with them: `<code>_reason` (why a claimed message
    is rejected) and `<code>_stored`.  Outputs of the stored rows are then plain filters."""
    reasons = staged.withColumns({f"{f.code}_reason": F.when(F.col(f"{f.code}_claim"), family_reason(f)) for f in FAMILIES})
    return reasons.withColumns({
        f"{f.code}_stored": F.col(f"{f.code}_claim") & F.col(f"{f.code}_reason").isNull() for f in FAMILIES})


def _reason(staged: DataFrame, family: Family) -> Column:
    name = f"{family.code}_reason"
    return F.col(name) if name in staged.columns else F.when(F.col(f"{family.code}_claim"), family_reason(family))


def _stored(staged: DataFrame, family: Family) -> Column:
    name = f"{family.code}_stored"
    return F.col(name) if name in staged.columns else F.col(f"{family.code}_claim") & family_reason(family).isNull()


def _rows_where(staged: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """Rows of `cols` for staged rows meeting `cond`.

    Stored rows with decisions are filtered.  Others go through a generator: a filter would be pushed below
    the staged projection with every envelope expression copied into the predicate and evaluated again.
    """
    if f"{FAMILIES[0].code}_stored" in staged.columns:
        return staged.where(cond).select(*cols)
    row = F.when(cond, F.array(F.struct(*cols)))
    return staged.select(F.explode(row).alias("_r")).select("_r.*")


def readings(staged: DataFrame, family: Family) -> DataFrame:
    """Accepted readings of one family: the position and the table's columns."""
    text = family_text(family)
    return _rows_where(staged, _stored(staged, family), _position(staged) + [text[c].alias(c) for c in family.columns])


def documents(staged: DataFrame, family: Family) -> DataFrame:
    """One document per accepted reading of one family, as JSON text."""
    return _rows_where(staged, _stored(staged, family), _position(staged) + [family_document(family).alias("doc")])


def unrouted(staged: DataFrame) -> DataFrame:
    """Parsed messages no family claims, with identity, tags and the raw payload."""
    claimed = F.col(f"{FAMILIES[0].code}_claim")
    for fam in FAMILIES[1:]:
        claimed = claimed | F.col(f"{fam.code}_claim")
    keep = F.col("_parsed") & F.col("problem").isNull() & ~claimed
    return _rows_where(staged, keep, [
        *_position(staged),
        F.timestamp_seconds(F.col("_time_epoch")).alias("time"),
        *[_text_at(path).alias(name) for name, path in (
            ("device_name", "$.deviceInfo.deviceName"), ("tenant_name", "$.deviceInfo.tenantName"),
            ("Address", "$.deviceInfo.tags.Address"), ("Location", "$.deviceInfo.tags.Location"))],
        F.when(F.col("_marked"), J.restore_nonfinite(J.object_text(F.col("_object"), F.col("_marked"))))
        .otherwise(F.to_json(F.col("_object"))).alias("data_json"),
    ])


def rejects(staged: DataFrame) -> DataFrame:
    """Unusable messages (family null) and failed family claims, each with a reason."""
    entries = [F.struct(F.lit(None).cast("string").alias("family"), F.col("problem").alias("reason"))]
    for fam in FAMILIES:
        entries.append(F.struct(F.lit(fam.code).alias("family"),
                                _reason(staged, fam).alias("reason")))
    found = F.filter(F.array(*entries), lambda e: e["reason"].isNotNull())
    return (staged.select(*_position(staged), F.explode(found).alias("r"))
            .select(*_position(staged), "r.family", "r.reason"))


def multi_family(staged: DataFrame) -> DataFrame:
    """Messages claimed by two or three families, with the claiming codes sorted."""
    codes = F.array(*[F.when(F.col(f"{fam.code}_claim"), F.lit(fam.code)) for fam in FAMILIES])
    fams = F.sort_array(F.filter(codes, lambda c: c.isNotNull()))
    return _rows_where(staged, F.size(fams) >= 2, [*[F.col(c) for c in POSITION], fams.alias("families")])


def ingest_counts(staged: DataFrame) -> DataFrame:
    """Per family: messages claimed, readings stored and claims rejected, in one aggregation."""
    aggs = []
    for fam in FAMILIES:
        aggs += [F.count_if(F.col(f"{fam.code}_claim")).alias(f"{fam.code}_routed"),
                 F.count_if(_stored(staged, fam)).alias(f"{fam.code}_stored")]
    wide = staged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(fam.code).alias("family"), F.col(f"{fam.code}_routed").alias("routed"),
                              F.col(f"{fam.code}_stored").alias("stored")) for fam in FAMILIES])
    return (wide.select(F.explode(rows).alias("r")).select("r.family", "r.routed", "r.stored")
            .withColumn("rejected", F.col("routed") - F.col("stored")))
