"""The rejection model ranks payments that it has not learnt from."""

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from claimflow.plans.rejection import payment_features, payment_rejection_model
from claimflow.plans.tables import ClaimsTables


def test_held_out_payments_are_ranked_by_rejection(spark, data_dir, tmp_path):
    tables = ClaimsTables.from_feeds(spark, f"{data_dir}/sf0.01")
    path = str(tmp_path / "model")
    scored = payment_rejection_model(tables, path).cache()
    assert scored.count() == scored.select("payment_id").distinct().count()
    assert scored.where("rejection_probability IS NULL OR rejection_probability NOT BETWEEN 0 AND 1").isEmpty()

    features = payment_features(tables)
    decided = scored.where("in_holdout").join(features.where("label IS NOT NULL").select("payment_id", "label"), "payment_id")
    area = BinaryClassificationEvaluator(rawPredictionCol="rejection_probability").evaluate(decided)
    assert area >= 0.6, area
    assert PipelineModel.load(path).transform(features.limit(5)).count() == 5


def test_the_forest_holds_no_constant_places(spark, data_dir, tmp_path):
    path = str(tmp_path / "model")
    payment_rejection_model(ClaimsTables.from_feeds(spark, f"{data_dir}/sf0.001"), path)
    *_, forest = PipelineModel.load(path).stages
    assert forest.numFeatures < 128
