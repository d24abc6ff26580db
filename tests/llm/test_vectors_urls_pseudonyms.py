"""Vector search, URL lists and pseudonyms against plain restatements and made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropcast.llm import queries
from cropcast.llm.neighbours import nearest_neighbours
from cropcast.llm.pseudonyms import pseudonymized
from cropcast.llm.quality_rules import quality_ledger
from cropcast.llm.near_duplicates import drop_near_duplicates
from cropcast.llm.url_filter import UrlRule, judge_urls
from cropcast.plans.tables import read_table


def test_neighbours_against_brute_force(spark, sf_medium):
    table = read_table(spark, sf_medium, "embeddings").toPandas()
    vectors, ids = np.stack(table["embedding"]).astype(float), table["vec_id"].to_numpy()
    rows = queries.nearest_vectors(spark, sf_medium).toPandas()
    found = right = 0
    for query, group in rows.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
        best = [n for n in np.lexsort((ids, distance)) if ids[n] != query][:10]
        assert group.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        assert np.allclose(group["score"], [distance[ids == i][0] for i in group["vec_id"]], rtol=1e-12)
        right += len(set(group["vec_id"]) & set(ids[best]))
        found += 10
    assert set(rows["query_id"]) == set(ids[ids % 100 == 0])
    assert right / found >= 0.9


def test_neighbours_with_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]),
            (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [None, 1.0]), (8, [3.0]), (9, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("clash"))
    found = nearest_neighbours(table, table, k=5).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [
        (0, 1, 1, 0.0), (0, 2, 2, 0.0), (1, 1, 0, 0.0), (1, 2, 2, 0.0), (2, 1, 0, 0.0), (2, 2, 1, 0.0)
    ]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_urls_equal_a_plain_longest_match(spark, sf_medium):
    urls = {row.page_id: row.url or "" for row in read_table(spark, sf_medium, "pages").collect()}
    for row in queries.judged_pages(spark, sf_medium).collect():
        after = urls[row.page_id].partition("://")[2]
        host = re.split("[/?#]", after)[0]
        path = re.split("[?#]", after[len(host) :])[0]
        assert (row.host, row.path) == (host.lower(), path)
        fits = [r for r in queries.URL_RULES if f".{row.host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
        assert (row.rule, row.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow"))


def test_odd_urls(spark):
    rules = [UrlRule("block", "a.b", "/x"), UrlRule("allow", "a.b", "/x/y/"), UrlRule("block", "b", "")]
    urls = ["HTTP://S.A.B/xyz", "h://a.b/x/y/z?q", "h://a.b/x/y", "h://ab/x", "h://b", None, "", "a.b/x", "h://É.b#://", "\n://b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit(1))
    found = {row.page_id: row.rule for row in judge_urls(pages, rules).collect()}
    assert list(found.values()) == ["a.b/x", "a.b/x/y/", "a.b/x", None, "b", None, None, None, "b", "b"]


# Everything personal below is made up for these tests.
PERSONAL = "Mail ann.lee@mail1.example.com, card 4981021525375367 or 4111-1111-1111-1111 44, call +1 (437) 555-0689, "
PERSONAL += "from 10.20.30.255 on 2024-02-29 and 31/12/1999."


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [PERSONAL, f"again {PERSONAL}", None, "", "no 4981021525375368 or 2023-02-30 or 1.2.3.256 $1 \\ here", "x" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return texts, [row[0] for row in rows.orderBy("id").select(pseudonymized(F.col("text"), "key")).collect()]


def luhn(number):
    digits = [int(d) for d in reversed(re.sub(r"\D", "", number))]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def test_pseudonyms_keep_form_and_links(replaced):
    _, (first, again, *_) = replaced
    assert first.kinds == ["email", "card", "card", "phone", "ip", "date", "date"]
    assert again.text == f"again {first.text}"
    form = r"Mail \S+@mail.invalid, card (\d{16}) or (\d{4}-\d{4}-\d{4}-\d{4}) 44, call \+1 \(\d{3}\) \d{3}-\d{4}, "
    form += r"from (\d+\.\d+\.\d+\.\d+) on \d{4}-\d\d-\d\d and \d\d/\d\d/\d{4}\."
    match = re.fullmatch(form, first.text)
    assert match
    assert luhn(match[1]) and luhn(match[2])
    assert all(int(part) < 256 for part in match[3].split("."))
    for value in re.findall(r"[\d./@-]{8,}", PERSONAL):
        assert value not in first.text


def test_pseudonyms_leave_other_text_alone(replaced):
    texts, rows = replaced
    assert [row.text for row in rows[2:]] == texts[2:]
    assert [row.kinds for row in rows[2:]] == [[]] * 4


def test_pseudonyms_of_other_countries_forms(spark):
    """Each value, made up for this test, changes within its form."""
    values = {
        "+49 30 12345678": r"\+49 \d\d \d{8}", "+49 (30) 1234567": r"\+49 \(\d\d\) \d{7}", "+14375550689": r"\+1\d{10}",
        "06 12 34 56 78": r"0\d( \d\d){4}", "31.12.1999": r"[0-3]\d\.[01]\d\.\d{4}",
        "12/31/1999": r"[01]\d/(1[3-9]|2\d|3[01])/\d{4}", "3782 822463 10005": r"\d{4} \d{6} \d{5}",
        "+1 (437) 555-0689": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    }
    rows = spark.createDataFrame([(value, f"a {value}, b") for value in values], "value string, text string")
    found = dict(rows.select("value", pseudonymized(F.col("text"), "key")["text"]).collect())
    for value, form in values.items():
        assert re.fullmatch(f"a {form}, b", found[value]), (value, found[value])
        assert value not in found[value]
    assert luhn(found["3782 822463 10005"])
    assert re.sub(r"\D", "", found["+14375550689"]) == re.sub(r"\D", "", found["+1 (437) 555-0689"])


def test_dates_with_the_month_first_are_a_permutation(spark):
    days = spark.sql("select explode(sequence(date'1990-01-01', date'1999-12-31')) as day").where("day(day) > 12")
    new = days.select(pseudonymized(F.date_format("day", "MM/dd/yyyy"), "key")["text"].alias("text"))
    assert new.where("int(substr(text, 4, 2)) > 12").distinct().count() == days.count()


def test_pseudonyms_are_a_permutation(spark):
    days = spark.sql("select explode(sequence(date'1990-01-01', date'1999-12-31')) as day")
    new = days.select(pseudonymized(F.date_format("day", "yyyy-MM-dd"), "key")["text"].alias("text"))
    assert new.distinct().count() == days.count()


def test_dropping_near_duplicates_keeps_columns_and_one_row_a_class(spark):
    long = " ".join(f"word{n}" for n in range(100))
    rows = [(1, long, "a"), (2, long + " more", "b"), (2, long + " more", "b"), (3, "other text", "c"), (3, "other text", "c"), (None, "x", "d")]
    table = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(row.class_id for row in kept.collect()) == ["a", "c", "d"]
    assert drop_near_duplicates(table.limit(0)).count() == 0
    assert quality_ledger(table.limit(0)).count() == 0


def test_pseudonyms_in_very_long_values(spark):
    """An address with 100,000 host labels and long runs of digits, all made up."""
    values = ["a@b" + ".b" * 100_000, "7" * 200_000, "1.2" * 100_000, "+49" + " 1" * 100_000, "1234-" * 60_000, "a." * 100_000 + "@"]
    rows = spark.createDataFrame([(at, f"see {value} there") for at, value in enumerate(values)], "id int, text string")
    found = dict(rows.select("id", pseudonymized(F.col("text"), "key")["kinds"]).collect())
    assert found[0] == ["email"] and len(found) == len(values)


def test_the_search_ends_on_very_small_vectors(spark):
    rows = [(at, [1e-200 * at, 2e-200]) for at in range(1, 30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert nearest_neighbours(table, table.where("vec_id < 3"), k=3).count() == 6
