"""The price model must beat a constant guess on held-out lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomtally.operators.clean import clean_for_documents
from roomtally.plans import pricing as M
from roomtally.sources import tables


def test_model_beats_mean_on_held_out_lines(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    frame = M.training_frame(clean_for_documents(tables.listing_rows(spark, root))).cache()
    model = M.train(frame, max_iter=20)
    every = M.estimates(frame, model)
    preds = every.where("split = 'test'")
    mean = frame.where("split = 'train'").agg(F.avg("_label")).first()[0]
    baseline = preds.select(F.sqrt(F.avg((F.col("_label") - F.lit(mean)) ** 2))).first()[0]
    assert M.log_rmse(preds) < 0.9 * baseline
    assert preds.count() == frame.where("split = 'test'").count()
    located = clean_for_documents(tables.listing_rows(spark, root)).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    assert every.where("predicted_price IS NOT NULL").count() == located.count()
    assert every.where("split = 'unpriced' AND price > 0").count() == 0


def test_one_large_file_is_trained_on_in_parts(spark, data_dir):
    frame = M.training_frame(clean_for_documents(tables.listing_rows(spark, f"{data_dir}/sf0.01")))
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    try:
        parts = M.in_parts(frame).checkpoint()
    finally:
        for name in sizes:
            spark.conf.unset(name)
    assert frame.rdd.getNumPartitions() == 1 < parts.rdd.getNumPartitions()
    assert parts.count() == frame.count()
