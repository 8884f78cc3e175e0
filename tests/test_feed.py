"""Atom feed parsing and typed landing, on hand-made pages.

All pages, ids, names and private fields below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tallyhouse import specs

UTC = dt.timezone.utc
NS = (
    'xmlns="http://www.w3.org/2005/Atom" xmlns:d="http://example.org/d" '
    'xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance"'
)


def entry(token, inner, entity="persoon", id_="p1", deleted="false", updated="2026-11-02T10:00:00.1234567Z",
          changed="2026-11-02T11:00:00"):
    link = "" if token is None else (
        f'<link rel="next" href="https://feed.example.org/Feed?skiptoken={token}&amp;category=x"/>'
    )
    return (
        f"<entry><title>{id_}</title><updated>{updated}</updated>{link}"
        f'<content type="application/xml"><d:{entity} id="{id_}" d:bijgewerkt="{changed}" '
        f'd:verwijderd="{deleted}">{inner}</d:{entity}></content></entry>'
    )


def page(*entries):
    return f'<?xml version="1.0" encoding="utf-8"?><feed {NS}><title>t</title>{"".join(entries)}</feed>'


def pages_df(spark, bodies):
    return spark.createDataFrame(
        [(i + 1, "x", "u", dt.datetime(2027, 1, 1, tzinfo=UTC), b) for i, b in enumerate(bodies)],
        specs.FEED_PAGE_SCHEMA,
    )


PERSON = (
    "<d:nummer>42</d:nummer><d:initialen>A.B.</d:initialen><d:roepnaam xsi:nil=\"true\"/>"
    "<d:tussenvoegsel></d:tussenvoegsel><d:achternaam>  Jansen &amp; Zn </d:achternaam>"
    "<d:geboortedatum>1970-01-01</d:geboortedatum><d:woonplaats>Ergens</d:woonplaats>"
    "<d:fractieLabel>XYZ</d:fractieLabel>"
)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-10-25T02:30:00", dt.datetime(2026, 10, 25, 0, 30)),  # repeated hour: summer offset
        ("2026-03-29T02:30:00", dt.datetime(2026, 3, 29, 1, 30)),  # skipped hour: winter offset
        ("2026-07-01T12:00:00.9999999", dt.datetime(2026, 7, 1, 10, 0, 0, 999999)),  # cut, not rounded
        ("2026-07-01T12:00:00+01:00", dt.datetime(2026, 7, 1, 11, 0)),
        ("2026-01-15T08:00:00.123Z", dt.datetime(2026, 1, 15, 8, 0, 0, 123000)),
    ],
)
def test_timestamps_conform_to_utc(spark, text, expected):
    from tallyhouse.functions.timestamps import source_instant

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(source_instant("t").alias("v")).first()["v"] == expected
