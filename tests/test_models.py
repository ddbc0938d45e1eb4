"""The churn model on users and days that it has not seen."""

import random

from clickflow.plans.models import churn_scores

SCHEMA = "user_id int, hp_stat_date string, log_type int, source int, map_col map<string,string>"


def test_churn_scores_rank_the_following_week(spark):
    """Made-up users, of whom every second one leaves on some day and opens the app less often before."""
    rng = random.Random(3)
    rows = []
    for user in range(400):
        leaves = rng.randint(3, 21) if user % 2 else 99
        for day in range(1, 22):
            if day < leaves and rng.random() < (0.4 if user % 2 else 0.8):
                rows += [(user, f"2024-03-{day:02d}", kind, 1, {"frameid": "f"}) for kind in (1, 2)]
    known = [r for r in rows if r[1] <= "2024-03-14"]
    back = {r[0] for r in rows if r[1] > "2024-03-14"}
    scores = {r.user_id: r.churn_probability for r in churn_scores(spark.createDataFrame(known, SCHEMA), "2024-03-14").collect()}
    assert set(scores) == {r[0] for r in known if r[1] > "2024-03-07"}
    gone, stayed = [[p for u, p in scores.items() if (u in back) == side] for side in (False, True)]
    ranked = sum((a > b) + (a == b) / 2 for a in gone for b in stayed) / (len(gone) * len(stayed))
    assert ranked > 0.8


def test_churn_scores_without_leavers(spark):
    rows = [(user, f"2024-03-{day:02d}", 1, 1, {}) for user in range(3) for day in (3, 12)]
    got = churn_scores(spark.createDataFrame(rows, SCHEMA), "2024-03-14").collect()
    assert [r.churn_probability for r in got] == [0.2] * 3
