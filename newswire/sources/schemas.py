"""Declared schemas of the feed tables.

The feed is headerless and positional: field ``i`` of a tab-separated line
binds to column ``i`` below, so this order is how raw files are read.
Codes stay strings (leading zeros matter, e.g. root code ``01``); ids, days,
counts and ``yyyyMMddHHmmss`` keys are longs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()


def _geo(prefix: str) -> list[tuple[str, T.DataType]]:
    return [
        (f"{prefix}_type", _I),
        (f"{prefix}_fullname", _S),
        (f"{prefix}_countrycode", _S),
        (f"{prefix}_adm1code", _S),
        (f"{prefix}_adm2code", _S),
        (f"{prefix}_lat", _D),
        (f"{prefix}_long", _D),
        (f"{prefix}_featureid", _S),
    ]


def _actor(n: int) -> list[tuple[str, T.DataType]]:
    names = ["code", "name", "countrycode", "knowngroupcode", "ethniccode",
             "religion1code", "religion2code", "type1code", "type2code", "type3code"]
    return [(f"actor{n}{x}", _S) for x in names]


# The 61 event fields, in feed order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = (
    [("globaleventid", _L), ("sqldate", _L), ("monthyear", _I), ("year", _I), ("fractiondate", _D)]
    + _actor(1)
    + _actor(2)
    + [("isrootevent", _I), ("eventcode", _S), ("eventbasecode", _S), ("eventrootcode", _S),
       ("quadclass", _I), ("goldsteinscale", _D), ("nummentions", _L), ("numsources", _L),
       ("numarticles", _L), ("avgtone", _D)]
    + _geo("actor1geo")
    + _geo("actor2geo")
    + _geo("actiongeo")
    + [("dateadded", _L), ("sourceurl", _S)]
)

# The 16 mention fields, in feed order.
MENTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("globaleventid", _L), ("eventtimedate", _L), ("mentiontimedate", _L), ("mentiontype", _I),
    ("mentionsourcename", _S), ("mentionidentifier", _S), ("sentenceid", _I),
    ("actor1charoffset", _I), ("actor2charoffset", _I), ("actioncharoffset", _I),
    ("inrawtext", _I), ("confidence", _I), ("mentiondoclen", _I), ("mentiondoctone", _D),
    ("mentiondocoriginalreporter", _S), ("mentiondocoriginalsource", _S),
]

# The 27 document-annotation fields, in feed order.
GKG_FIELDS: list[tuple[str, T.DataType]] = (
    [("gkgrecordid", _S), ("date", _L), ("sourcecollectionidentifier", _I)]
    + [(c, _S) for c in (
        "sourcecommonname", "documentidentifier", "counts", "v2counts", "themes", "v2themes",
        "locations", "v2locations", "persons", "v2persons", "organizations", "v2organizations",
        "tone", "v2tone", "dates", "gcam", "sharingimage", "relatedimages", "socialimageembeds",
        "socialvideoembeds", "quotations", "allnames", "amounts", "translationinfo")]
)

FEED_FIELDS: dict[str, list[tuple[str, T.DataType]]] = {
    "news_events": EVENT_FIELDS,
    "mentions": MENTION_FIELDS,
    "gkg": GKG_FIELDS,
}

BATCH_TS = "batch_ts"


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def feed_schema(table: str, with_batch: bool = True) -> T.StructType:
    """Schema of a stored feed table: its feed fields, then ``batch_ts``."""
    fields = list(FEED_FIELDS[table])
    if with_batch:
        fields.append((BATCH_TS, _L))
    return _struct(fields)


COUNTRY_REGIONS = _struct([("country_code", _S), ("region", _S)])
FEED_MANIFEST = _struct([("line", _S), ("polled_at", T.TimestampType())])
FEED_ARCHIVES = _struct([("archive_name", _S), ("content", T.BinaryType())])

# Schema of Spark's ``binaryFile`` source, which a file stream must state.
BINARY_FILE = T.StructType([
    T.StructField("path", _S, False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", _L, False),
    T.StructField("content", T.BinaryType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "news_events": feed_schema("news_events"),
    "mentions": feed_schema("mentions"),
    "gkg": feed_schema("gkg"),
    "country_regions": COUNTRY_REGIONS,
    "feed_manifest": FEED_MANIFEST,
    "feed_archives": FEED_ARCHIVES,
}

# Archive-name suffix (lower case) -> stored table, for routing landed files.
ARCHIVE_SUFFIXES: dict[str, str] = {
    ".export.csv.zip": "news_events",
    ".mentions.csv.zip": "mentions",
    ".gkg.csv.zip": "gkg",
}
