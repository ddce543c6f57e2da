"""Profiles as of a post's time and mention ranks, on rows made up for these tests."""

import datetime as dt
import random

import numpy as np
import pytest

from martflow.operators import profiles

USERS = "id string, name string, username string, description string, observed_at timestamp_ntz"
POSTS = "id string, author_id string, created_at timestamp_ntz"


def at(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def test_profile_is_the_last_one_not_after_the_post(spark):
    r = random.Random(4)
    users = [(f"u{r.randrange(4)}", r.choice(["A", "B", None, ""]), f"h{i}", None, at(r.randrange(0, 400, 3))) for i in range(60)]
    users = list({(u[0], u[4]): u for u in users}.values())
    posts = [(str(i), "u0" if i % 3 else r.choice(["u1", "u2", "u3", "u9", None]), at(r.randrange(-50, 450))) for i in range(300)]
    expected = set()
    for i, author, created in posts:
        seen = max(((u[4], u[1], u[2]) for u in users if u[0] == author and u[4] <= created), default=(None,) * 3, key=lambda s: s[0])
        expected.add((i, author, created, seen[1], seen[2], seen[0]))
    got = profiles.profiles_as_of(spark.createDataFrame(posts, POSTS), spark.createDataFrame(users + users[:9], USERS))
    assert {tuple(row) for row in got.collect()} == expected and got.count() == 300


def test_later_snapshots_change_nothing_and_tables_may_be_empty(spark):
    posts = spark.createDataFrame([("1", "u", at(5)), ("2", None, at(5))], POSTS)
    users = [("u", "now", "h", None, at(5)), ("u", "later", "h2", None, at(6)), (None, "x", "y", None, at(1))]
    got = {tuple(r) for r in profiles.profiles_as_of(posts, spark.createDataFrame(users, USERS)).collect()}
    assert got == {("1", "u", at(5), "now", "h", at(5)), ("2", None, at(5), None, None, None)}
    assert profiles.profiles_as_of(posts, spark.createDataFrame([], USERS)).count() == 2
    assert profiles.profiles_as_of(posts.limit(0), spark.createDataFrame(users, USERS)).count() == 0


def test_mentions_are_whole_handles(spark):
    users = spark.createDataFrame([("1", "", "Ana", None, at(0)), ("1", "", "ANNA", None, at(9)), ("2", "", "bo", None, at(0))], USERS)
    texts = [("1", "@Bo, @bo! x@no _@no é@no @c_1-@anna"), ("2", "@@ANNA"), ("2", None), ("3", "@bo"), (None, "@bo"), ("2", "nobody")]
    links = profiles.mention_links(spark.createDataFrame(texts, "author_id string, text string"), users)
    assert {tuple(r) for r in links.collect()} == {("anna", "bo"), ("anna", "c_1"), ("bo", "anna")}


@pytest.mark.parametrize("links", [
    [("a", "b")],
    [("a", "b"), ("b", "a"), ("c", "a")],
    [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "e")],
    sorted({(f"n{a}", f"n{b}") for a, b in np.random.default_rng(2).integers(0, 40, (150, 2)).tolist() if a != b} | {(f"n{i}", "hub") for i in range(30)}),
])
def test_rank_solves_its_equation(spark, links):
    names = sorted({n for link in links for n in link})
    size, place = len(names), {n: i for i, n in enumerate(names)}
    moves = np.zeros((size, size))
    for a, b in links:
        moves[place[b], place[a]] = 1 / sum(x == a for x, _ in links)
    moves[:, moves.sum(axis=0) == 0] = 1 / size
    solution = np.linalg.solve(np.eye(size) - 0.85 * moves, np.full(size, 0.15 / size))
    got = {r.handle: r for r in profiles.page_rank(spark.createDataFrame(links, "src string, dst string")).collect()}
    assert sorted(got) == names and sum(r.score for r in got.values()) == pytest.approx(1, abs=1e-12)
    assert max(abs(got[n].score - solution[i]) for n, i in place.items()) < 1e-9
    assert {n: got[n].n_mentioned_by for n in names} == {n: sum(b == n for _, b in links) for n in names}


def test_rank_of_no_links(spark):
    assert profiles.page_rank(spark.createDataFrame([], "src string, dst string")).count() == 0
