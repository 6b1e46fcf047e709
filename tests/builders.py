"""Small nested posts for tests. All names and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from feedlens.schemas import POST

T0 = dt.datetime(2026, 4, 12, 10, 0, tzinfo=dt.timezone.utc)


def user(name, lang="es", followers=10, friends=5, statuses=1, uid=None):
    return (followers, friends, uid or name, lang, name, statuses)


def post(pid, name, text="hola", lang="es", user_lang="es", rt_of=None, place=None,
         created=T0, followers=10, friends=5):
    retweeted = None if rt_of is None else (f"o{pid}", None if rt_of is False else user(rt_of))
    return (str(pid), created, lang, None if place is None else (place, "XX", "city"), retweeted,
            text, user(name, user_lang, followers, friends))


def posts_df(spark, rows):
    return spark.createDataFrame(rows, POST)
