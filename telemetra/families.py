"""The three sensor families as data.

A family decides which messages it claims, which envelope fields it stores and how, what makes a
reading acceptable, which fields its documents keep, and which numeric columns become forecast
series.  Operators read these specs instead of repeating code per family.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A stored text column taken from the message payload (`object`)."""

    name: str
    key: str
    absent: str | None  # value stored when the key is absent: '' or None (SQL NULL)


@dataclass(frozen=True)
class Family:
    code: str
    table: str
    identity: str  # stored identity column
    identity_key: str  # its key under deviceInfo
    upper_identity: bool  # store the identity upper-cased
    identity_required_text: bool  # a null or non-text identity rejects the message
    route_keys: tuple[str, ...]  # payload keys that claim a message
    route_name_prefix: str | None  # upper-cased deviceName prefix that also claims a message
    fields: tuple[Field, ...]
    required: tuple[str, ...]  # columns tested for holding a value
    require_all: bool  # all of `required` (True) or at least one (False)
    doc_rule: str  # 'truthy' or 'nonempty': how identity and text fields enter documents
    doc_fields: tuple[str, ...]  # payload columns that enter documents
    doc_metrics: tuple[str, ...]  # payload columns that enter documents when holding a value
    series: tuple[tuple[str, str], ...]  # (series key, source column)
    export: str
    export_identity: str  # export column holding the identity
    export_payload: tuple[tuple[str, str], ...]  # (export column, payload key)
    keep_payload_nulls: bool  # published messages keep explicit nulls inside `object`
    display: tuple[str, ...]  # report columns besides pos, id and time
    display_numeric: tuple[str, ...]  # report columns read as numbers
    display_required: tuple[str, ...]  # numeric columns a report row needs
    nonfinite_checked: tuple[str, ...] | None = None  # columns where a bare NaN rejects; None: all stored


    @property
    def columns(self) -> tuple[str, ...]:
        """Stored reading columns after the message position, in table order."""
        return ("time", self.identity, "Address", "Location") + tuple(f.name for f in self.fields)

    @property
    def metrics(self) -> tuple[str, ...]:
        return tuple(c for _, c in self.series)


_AIR_METRICS = ("co2", "temperature", "humidity", "pressure")

DISTANCE = Family(
    code="EM310",
    table="distance_readings",
    identity="device_name",
    identity_key="deviceName",
    upper_identity=False,
    identity_required_text=False,
    route_keys=("distance",),
    route_name_prefix=None,
    fields=(Field("distance", "distance", ""), Field("status", "status", "")),
    required=("distance", "status"),
    require_all=True,
    doc_rule="truthy",
    doc_fields=("distance", "status"),
    doc_metrics=(),
    series=(("EM310", "distance"),),
    export="distance_export",
    export_identity="device_name",
    export_payload=(("distance", "distance"), ("status", "status")),
    keep_payload_nulls=False,
    display=("device_name", "distance", "status"),
    display_numeric=("distance",),
    display_required=("distance",),
    nonfinite_checked=("distance", "status"),
)

AIR = Family(
    code="EM500",
    table="air_readings",
    identity="device_name",
    identity_key="deviceName",
    upper_identity=True,
    identity_required_text=True,
    route_keys=_AIR_METRICS,
    route_name_prefix="EMS-",
    fields=tuple(
        f for m in _AIR_METRICS for f in (Field(m, m, None), Field(f"{m}_status", f"{m}_status", ""),
                                          Field(f"{m}_message", f"{m}_message", ""))
    ),
    required=_AIR_METRICS,
    require_all=False,
    doc_rule="nonempty_text",
    doc_fields=(),
    doc_metrics=_AIR_METRICS,
    series=(("EM500_CO2", "co2"), ("EM500_TEMP", "temperature"), ("EM500_HUM", "humidity"),
            ("EM500_PRES", "pressure")),
    export="air_export",
    export_identity="device_name",
    export_payload=tuple((c, c) for m in _AIR_METRICS for c in (m, f"{m}_status", f"{m}_message")),
    keep_payload_nulls=True,
    display=("device_name", "co2", "temperature", "humidity", "pressure"),
    display_numeric=_AIR_METRICS,
    display_required=("co2", "temperature", "humidity"),
)

SOUND = Family(
    code="WS302",
    table="sound_readings",
    identity="tenant_name",
    identity_key="tenantName",
    upper_identity=False,
    identity_required_text=False,
    route_keys=("LAeq", "LAI", "LAImax"),
    route_name_prefix=None,
    fields=(Field("LAeq", "LAeq", None), Field("LAI", "LAI", None), Field("LAImax", "LAImax", None),
            Field("status", "status", "")),
    required=("LAeq", "LAI", "LAImax"),
    require_all=False,
    doc_rule="nonempty",
    doc_fields=("status",),
    doc_metrics=("LAeq", "LAI", "LAImax"),
    series=(("WS302_LAeq", "LAeq"), ("WS302_LAI", "LAI"), ("WS302_LAImax", "LAImax")),
    export="sound_export",
    export_identity="tenant_name",
    export_payload=(("laeq", "LAeq"), ("lai", "LAI"), ("laimax", "LAImax"), ("status", "status")),
    keep_payload_nulls=True,
    display=("tenant_name", "LAeq", "LAI", "LAImax", "status"),
    display_numeric=("LAeq", "LAI", "LAImax"),
    display_required=("LAeq",),
)

FAMILIES: tuple[Family, ...] = (DISTANCE, AIR, SOUND)
BY_CODE = {f.code: f for f in FAMILIES}
BY_TABLE = {f.table: f for f in FAMILIES}

# The eight forecast series in their fixed order, with their family.
SERIES: tuple[tuple[str, str, Family], ...] = tuple((s, c, f) for f in FAMILIES for s, c in f.series)
SERIES_KEYS: tuple[str, ...] = tuple(s for s, _, _ in SERIES)

# Candidate models in tie-break order: on equal R² the earlier one wins.
MODEL_ORDER: tuple[str, ...] = ("LinearRegression", "RandomForest", "GradientBoosting")

# Band labels of the confusion matrix, lowest first.
BANDS: tuple[str, ...] = ("low", "medium", "high")
