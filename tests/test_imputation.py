import pytest

from tests.oracle import assert_same
from valora.plans import imputation


@pytest.mark.parametrize("name", [
    "impute_coordinates", "coordinate_null_counts", "room_imputer_fit", "impute_auction_rooms",
    "price_model_training_rows", "feature_moments", "points_of_interest_valid", "poi_distance_features",
])
def test_imputation_queries_match_sql(spark, sf001, name):
    df = getattr(imputation, name)(spark, sf001)
    assert_same(df, getattr(imputation, name.upper() + "_SQL"), sf001)


def test_approx_median_parking_close_to_exact(spark, sf001):
    approx = imputation.approx_median_parking(spark, sf001).collect()[0]
    rows = [r[0] for r in imputation.training_base(spark, sf001).select("n_garagem").collect() if r[0] is not None]
    rows.sort()
    n = len(rows)
    assert approx["n_values"] == n
    lo = rows[max(0, int(0.5 * n - 0.01 * n) - 1)]
    hi = rows[min(n - 1, int(0.5 * n + 0.01 * n))]
    assert lo <= approx["median_parking"] <= hi and approx["median_parking"] in rows
