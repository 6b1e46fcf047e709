"""Retweets in time, overlapping audiences, influence and hashtags used together, each
against a plain computation over small rows. All posts are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from feedlens.operators import hashtags, retweets, users
from feedlens.operators.influence import influence
from tests.builders import T0, post, posts_df, user


def retweet(pid, name, original, author, at):
    row = list(post(pid, name, rt_of=author or "x", created=at))
    row[4] = (original, user(author) if author else None)
    return tuple(row)


def micros(n):
    return T0 + dt.timedelta(microseconds=n)


def test_median_retweet_of_an_original_that_holds_half_of_all(spark):
    pick = random.Random(3)
    times = {"hot": [pick.choice([7, 3_600_000_000 * pick.randrange(50) + pick.randrange(9)]) for _ in range(300)],
             "even": [5, 1, 9, 5], "one": [4], "same": [8, 8, 8]}
    times |= {f"o{n}": [pick.randrange(10**10) for _ in range(pick.randrange(1, 7))] for n in range(70)}
    rows = [retweet(f"{o}-{n}", "a", o, None if n else "author", micros(at)) for o, own in times.items() for n, at in enumerate(own)]
    pick.shuffle(rows)
    ignored = [post("x", "a"), retweet("y", "a", None, "b", T0), retweet("z", "a", "hot", "b", None)]
    got = retweets.cascade_timing(posts_df(spark, rows + rows[:20] + ignored)).collect()
    expected = []
    for original, own in times.items():
        own = sorted(own)
        middle = own[(len(own) + 1) // 2 - 1]
        expected.append((-len(own), original, "author", (middle - own[0]) / 1e6, micros(middle)))
    assert [(-r.retweets, r.original_id, r.author, r.median_delay_s, r.median_retweet_at.replace(tzinfo=dt.timezone.utc))
            for r in got] == sorted(expected)


def test_audiences_are_compared_without_repeats(spark):
    pick = random.Random(4)
    pairs = [(f"u{pick.randrange(15)}", f"l{pick.randrange(6)}") for _ in range(120)]
    rows = [retweet(n, a, f"o{n}", b, T0) for n, (a, b) in enumerate(pairs)]
    leaders = [name for _, name in sorted((-n, name) for name, n in Counter(b for _, b in pairs).items())][:4]
    audience = {x: {a for a, b in pairs if b == x} for x in leaders}
    expected = [(a, b, len(audience[a]), len(audience[b]), len(audience[a] & audience[b]),
                 len(audience[a] & audience[b]) / len(audience[a] | audience[b]))
                for a, b in itertools.combinations(sorted(leaders), 2) if audience[a] & audience[b]]
    got = [tuple(r) for r in retweets.audience_overlap(posts_df(spark, rows + rows[:9]), k=4).collect()]
    assert got == sorted(expected, key=lambda r: (-r[5], r[0], r[1]))


@pytest.mark.parametrize("crowd", [retweets.CROWD, 3])
def test_accounts_that_retweet_the_same_within_minutes(spark, monkeypatch, crowd):
    monkeypatch.setattr(retweets, "CROWD", crowd)
    pick = random.Random(11)
    rts = [(f"u{pick.randrange(9)}", pick.choice(["hot", "hot", "o1", "o2", "o3"]), pick.randrange(9000) * 1_000_000)
           for _ in range(150)]
    # Exactly ten minutes apart, across the start of a slot, and a microsecond more.
    rts += [("a", "edge", 5), ("b", "edge", 600_000_005), ("c", "edge", 600_000_006), ("a", "alone", 0)]
    rows = [retweet(n, a, o, "x", micros(at)) for n, (a, o, at) in enumerate(rts)]
    ignored = [retweet("n1", None, "edge", "x", T0), retweet("n2", "d", "edge", "x", None), retweet("n3", "d", None, "x", T0)]
    own = {a: {o for b, o, _ in rts if a == b} for a, _, _ in rts}
    met = {(a, b, o) for a, o, s in rts for b, p, t in rts if o == p and a < b and abs(s - t) <= 600_000_000}
    counts = Counter((a, b) for a, b, _ in met)
    expected = [(a, b, n, n / min(len(own[a]), len(own[b]))) for (a, b), n in counts.items()]
    got = [tuple(r) for r in retweets.coordinated_retweeters(posts_df(spark, rows + rows[:9] + ignored)).collect()]
    assert got == sorted(expected, key=lambda r: (-r[2], r[0], r[1]))
    assert ("a", "b") in counts and ("a", "c") not in counts


def test_only_crowds_are_copied_to_meet(spark, monkeypatch):
    monkeypatch.setattr(retweets, "CROWD", 4)
    rows = [("calm", f"u{n}", n // 2) for n in range(8)] + [("hot", f"u{n}", 5) for n in range(10)] + [("hot", "late", 6)]
    slots = spark.createDataFrame([(*row, 0, 0) for row in rows], "original string, account string, slot long, first long, last long")
    one, other = retweets.meetings(slots)
    assert one.where("original = 'calm'").count() == 8 and other.where("original = 'calm'").count() == 16
    # Ten accounts in three rows meet eleven in three columns: each pair once, in nine places.
    met = one.alias("x").join(other.alias("y"), ["original", "slot", "row", "column"]).where("original = 'hot' and slot = 5")
    assert met.select("x.account", "y.account").distinct().count() == met.count() == 110
    assert one.where("original = 'hot' and slot = 5").groupBy("row", "column").count().count() <= 9


def test_accounts_that_come_and_go_between_leaders(spark):
    early, late = T0, T0 + dt.timedelta(days=1)
    rows = [retweet(n, *x) for n, x in enumerate([
        ("a", "o1", "L", early), ("a", "o2", "M", early), ("a", "o3", "M", late),  # a tie goes to L
        ("b", "o1", "M", early), ("c", "o1", "M", late), ("d", "o2", "L", late), ("d", "o3", "L", late), ("d", "o4", "M", late)])]
    got = [tuple(r) for r in retweets.support_shifts(posts_df(spark, rows), late).collect()]
    assert got == [("L", "M", 1), ("M", None, 1), (None, "L", 1), (None, "M", 1)]


def solved(edges, damping=0.85):
    ids = sorted({x for a, b, _ in edges for x in (a, b)})
    at = {name: n for n, name in enumerate(ids)}
    size = len(ids)
    total = Counter()
    for a, _, w in edges:
        total[a] += w
    passed = np.zeros((size, size))
    for a, b, w in edges:
        passed[at[b], at[a]] += w / total[a]
    for name in ids:
        if not total[name]:
            passed[:, at[name]] = 1 / size
    return dict(zip(ids, np.linalg.solve(np.eye(size) - damping * passed, np.full(size, 1 - damping))))


def test_influence_solves_its_equations(spark):
    pick = random.Random(5)
    graphs = [[("a", "b", 2)], [("a", "a", 3), ("a", "b", 1)], [("a", "b", 2), ("b", "a", 5), ("c", "a", 2), ("d", "e", 9)],
              [(f"n{a}", f"n{b}", w) for a, b, w in {(pick.randrange(40), pick.randrange(25), pick.randrange(2, 9)) for _ in range(150)}]]
    for edges in graphs:
        edges = [(a, b, sum(w for *x, w in edges if x == [a, b])) for a, b in sorted({(a, b) for a, b, _ in edges})]
        exact = solved(edges)
        for times in (1, 7):
            rows = influence(spark.createDataFrame([(a, b, w * times) for a, b, w in edges], "src string, dst string, weight long")).collect()
            found = {r.id: r.influence for r in rows}
            assert found == {name: pytest.approx(value, rel=1e-3) for name, value in exact.items()}
            assert sum(found.values()) == pytest.approx(len(exact), rel=1e-3)
            assert [r.influence for r in rows] == sorted(found.values(), reverse=True)


def test_pairs_of_hashtags_count_a_post_once(spark):
    texts = ["#b #a #B #c", "#a.#b", "#a #a", "no tag", "#d#a", ""]
    rows = [post(n, "x", text=t) for n, t in enumerate(texts)] + [post(9, "x", text="#a #b", rt_of="y")]
    got = [tuple(r) for r in hashtags.hashtag_pairs(posts_df(spark, rows + rows[:1])).collect()]
    assert got == [("#A", "#B", 2), ("#A", "#C", 1), ("#A", "#D", 1), ("#B", "#C", 1)]
    assert sum(r[2] for r in got) == 3 + 1 + 1


def test_a_hashtag_that_skips_a_day_rises_from_zero(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = [post(n, "x", text=t, created=at) for n, (t, at) in enumerate([
        ("none yet", day(0)), ("#a #a #a #b", day(1)), ("#b #b #c", day(2)), ("#a", day(3)), ("#a", day(5)), ("#lost", None)])]
    got = [(r.day - T0.date(), r["rank"], *r[2:]) for r in hashtags.daily_rising_hashtags(posts_df(spark, rows + rows[:2]), k=2).collect()]
    assert [(d.days, *rest) for d, *rest in got] == [
        (1, 1, "#A", 3, 0, 3), (1, 2, "#B", 1, 0, 1), (2, 1, "#B", 2, 1, 1), (2, 2, "#C", 1, 0, 1), (3, 1, "#A", 1, 0, 1), (5, 1, "#A", 1, 0, 1)]


def test_growth_takes_the_outermost_ids_of_equal_times(spark):
    rows = [post(pid, "a", created=micros(at), followers=n) for pid, at, n in [("2", 0, 50), ("10", 0, 40), ("3", 9, 70), ("30", 9, 10)]]
    rows += [post("5", "b", followers=3), post("6", "b", followers=None), post("7", "c", created=None)]
    got = [(r.screen_name, r.snapshots, r.first_followers, r.last_followers, r.growth) for r in users.follower_growth(posts_df(spark, rows)).collect()]
    assert got == [("b", 1, 3, 3, 0), ("a", 4, 40, 10, -30)]
