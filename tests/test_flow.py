"""The end-to-end edge flow against a brute-force computation on the sample log."""

import math

from tests.conftest import data_root
from thermohub.operators import model as clf
from thermohub.plans import flows
from thermohub.sources import tables


def test_score_and_monitor_flow_without_an_outage(spark):
    data_dir = str(data_root() / "sf0.01")
    got = flows.score_and_monitor_flow(spark, data_dir, outage_seconds=0).collect()
    model = clf.resolve_model(tables.model_registry(spark, data_dir), "temp_anomaly_clf")
    weights = dict(zip(model.features, model.coefficients))
    samples = [
        r for r in tables.sensor_samples(spark, data_dir).collect()
        if not r.device_id.startswith("pi-th-") and r.temperature is not None and r.humidity is not None
    ]
    by_device = {}
    for r in sorted(samples, key=lambda r: (r.sampled_at, r.sample_id), reverse=True):
        by_device.setdefault(r.device_id, [])
        if len(by_device[r.device_id]) < 10:
            by_device[r.device_id].append(r)
    want = {}
    for dev, rows in by_device.items():
        for rank, r in enumerate(rows, start=1):
            z = model.intercept + weights["ambient_temperature"] * r.temperature + weights["ambient_humidity"] * r.humidity
            want[(dev, rank)] = (r.sample_id, int(z > 0), 1 / (1 + math.exp(-abs(z))))
    assert {(r.device_id, r.rank) for r in got} == set(want)
    for r in got:
        sample_id, pred, prob = want[(r.device_id, r.rank)]
        assert r.sample_id == sample_id and r.prediction == pred and math.isclose(r.probability, prob, rel_tol=1e-12)
        assert r.point_time is not None


def test_replayed_direct_messages_carry_a_consistent_alert_property(spark):
    from thermohub.operators.encode import as_envelopes, reading_replay_encode
    from thermohub.operators.readings import alert_property_mismatch

    data_dir = str(data_root() / "sf0.01")
    envelopes = as_envelopes(reading_replay_encode(tables.sensor_samples(spark, data_dir)))
    direct = envelopes.where("system_properties['iothub-connection-device-id'] like 'pi-th-%'")
    assert direct.where("properties['temperatureAlert'] is null").count() == 0
    checked = alert_property_mismatch(envelopes).collect()
    assert checked and all(r.n_mismatches == 0 for r in checked)
    # NaN readings are not usable readings, so the check leaves them out
    usable = reading_replay_encode(tables.sensor_samples(spark, data_dir)).where(
        "device_id like 'pi-th-%' and not isnan(temperature) and not isnan(humidity)"
    )
    assert sum(r.n_flagged_readings for r in checked) == usable.count()
