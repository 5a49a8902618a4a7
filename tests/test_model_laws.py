"""What the searches and loss curves of the models have to fulfil."""

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import revenue_models


def test_loss_falls_over_the_rounds(spark, sf_dir):
    rows = revenue_models.revenue_iteration_loss(spark, sf_dir).orderBy("round").collect()
    assert [r.round for r in rows] == list(range(1, 51)) and rows[-1].train_rmse < rows[0].train_rmse
    train = revenue_models.session_matrix(spark, sf_dir)[0].where("split = 'train'")
    nothing = train.where("holdout").agg(F.sqrt(F.avg(F.col("target") ** 2))).first()[0]
    assert rows[-1].valid_rmse < nothing


def test_grid_search_marks_the_lowest_error(spark, sf_dir):
    rows = revenue_models.revenue_grid_search(spark, sf_dir).collect()
    assert sorted((r.max_depth, r.max_iter) for r in rows) == [(d, n) for d in (3, 5, 8) for n in (20, 50)]
    assert [r for r in rows if r.best] == [min(rows, key=lambda r: (r.mean_rmse, r.max_depth, r.max_iter))]
    train = revenue_models.session_matrix(spark, sf_dir)[0].where("split = 'train'")
    target = [np.array([r.target for r in train.where(F.col("fold3") == f).collect()]) for f in range(3)]
    for f in range(3):
        mean = np.concatenate([t for i, t in enumerate(target) if i != f]).mean()
        assert all(0 < r.fold_rmse[f] <= np.sqrt(np.mean((target[f] - mean) ** 2)) + 0.05 for r in rows)
    visitors = train.select("full_visitor_id", "fold3").distinct()
    assert visitors.count() == visitors.select("full_visitor_id").distinct().count()
