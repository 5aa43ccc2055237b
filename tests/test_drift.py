"""Merchants that change their categories, against a plain count."""

from collections import Counter, defaultdict
from fractions import Fraction

from cardrisk.functions.calendar import parse_transaction_time
from cardrisk.operators.timelines import merchant_category_drift


def test_category_drift_matches_plain_counts(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.01/card_feed.parquet")
    months = defaultdict(lambda: defaultdict(Counter))
    for merch, cat, time in feed.select("merch", "cat_id", parse_transaction_time("transaction_time")).collect():
        if merch is not None and cat is not None and time is not None:
            months[merch][time.date().replace(day=1)][cat.strip(" ").lower()] += 1

    def top(counts):
        return min(counts, key=lambda c: (-counts[c], c))

    want = {}
    for merch, by_month in months.items():
        earlier = Counter()
        for month in sorted(by_month):
            now = by_month[month]
            n, e = sum(now.values()), sum(earlier.values())
            if n >= 10 and e >= 10:
                drift = sum(abs(Fraction(now[c], n) - Fraction(earlier[c], e)) for c in set(now) | set(earlier)) / 2
                if drift >= Fraction(1, 2):
                    want[merch, month] = (n, e, float(drift), top(now), top(earlier))
            earlier = earlier + now
    got = {(r[0], r[1]): tuple(r)[2:] for r in merchant_category_drift(feed).collect()}
    assert want and got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:2] + got[key][3:] == row[:2] + row[3:] and abs(got[key][2] - row[2]) < 1e-12
