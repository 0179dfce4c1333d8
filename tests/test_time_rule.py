"""The trip-time rule against an independent pure-Python reading of it, on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarterflow.functions.timestamps import parse_utc_timestamp

_RULE = re.compile(
    r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?\s*$",
    re.ASCII,
)


def expected(text):
    """UTC wall time the rule gives, or None."""
    m = _RULE.match(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    base += dt.timedelta(microseconds=int((frac or "")[:6].ljust(6, "0")))
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


digits = st.integers(min_value=0, max_value=99)
valid_like = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, pad: (
        f"{pad}{y:04d}-{mo}-{d:02d}" + (f"{sep}{h}:{mi:02d}:{s:02d}{frac}{zone}" if sep else zone) + pad
    ),
    st.integers(min_value=1900, max_value=2100),
    st.integers(min_value=0, max_value=13),
    st.integers(min_value=0, max_value=32),
    st.sampled_from(["", " ", "T", "_"]),
    st.integers(min_value=0, max_value=25),
    st.integers(min_value=0, max_value=61),
    st.integers(min_value=0, max_value=61),
    st.sampled_from(["", ".5", ".000", ".123456789"]),
    st.sampled_from(["", "Z", "+01:00", "-05:00", "+5:00", "z"]),
    st.sampled_from(["", " ", "\t"]),
)
junk = st.text(alphabet="0123456789-:/ TZ.+x", max_size=25)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(valid_like, junk), min_size=1, max_size=30))
def test_parse_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.ts for r in df.select("s", parse_utc_timestamp("s").alias("ts")).collect()}
    for t in texts:
        want = expected(t)
        if want is not None and not (dt.datetime(1, 1, 2) <= want <= dt.datetime(9999, 12, 30)):
            continue
        assert got[t] == want, repr(t)
