"""Retraining with several estimators: what is published, and when nothing is."""

import math

from pyspark.ml.classification import LogisticRegression

from tests.conftest import data_root
from thermohub.operators import model as clf
from thermohub.plans import classifier
from thermohub.sources import tables


def test_the_best_candidate_is_published_once(spark, tmp_path):
    folder, work = str(data_root() / "sf0.01"), str(tmp_path)
    usable = classifier.training_set_stage(spark, folder, str(tmp_path / "stage")).where("usable").count()
    runs = [{r.candidate: r for r in classifier.continuous_training(spark, folder, run_id="a", work_dir=work).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and set(runs[0]) == {"deployed", "logistic", "linear_svm"}
    deployed = runs[0]["deployed"]
    assert {r.n_test for r in runs[0].values()} == {math.ceil(usable / 4)}
    assert all(r.accuracy >= deployed.accuracy - 0.02 for r in runs[0].values())
    published = [r for r in runs[0].values() if r.published]
    better = max(r.accuracy for r in runs[0].values() if r.candidate != "deployed") > deployed.accuracy
    assert [r.version for r in published] == ([deployed.version + 1] if better else [])
    before, after = tables.model_registry(spark, folder).count(), classifier.Registry(spark, f"{work}/registry").read().count()
    assert after == before + len(published)
    reports = classifier.read_run_metrics(spark, f"{work}/run_metrics").select("run_id").distinct().collect()
    assert {r.run_id for r in reports} == {"a/deployed", "a/logistic", "a/linear_svm"}


def test_a_worse_candidate_leaves_the_registry_alone(spark, tmp_path):
    def blind(n_rows, c, features, label):
        pipeline = clf.logistic_pipeline(n_rows, c, features, label)
        heavy = LogisticRegression(featuresCol="features", labelCol=label, regParam=1e9)
        return pipeline.setStages([pipeline.getStages()[0], heavy])

    folder = str(data_root() / "sf0.01")
    rows = {r.candidate: r for r in classifier.continuous_training(spark, folder, {"blind": blind}, work_dir=str(tmp_path)).collect()}
    assert not any(r.published for r in rows.values()) and rows["blind"].version is None
    assert classifier.Registry(spark, f"{tmp_path}/registry").read().count() == tables.model_registry(spark, folder).count()


def test_without_a_deployed_model_the_best_fit_is_the_first_version(spark, tmp_path):
    rows = classifier.continuous_training(spark, str(data_root() / "sf0.001"), name="new_clf", work_dir=str(tmp_path)).collect()
    assert [r.version for r in rows if r.published] == [1] and "deployed" not in {r.candidate for r in rows}
