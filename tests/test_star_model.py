from feedhouse.plans.text import review_star_model_job


def test_stored_texts_are_scored(spark, small):
    """The scores come from the texts as stored for the fit, which are not published again."""
    scored = review_star_model_job(spark, small)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    stars = [r.predicted_stars for r in scored.collect()]
    assert stars and set(stars) <= {1, 2, 3, 4, 5}
