from amberline.plans.analysis.jobs import red_kri_evidence
from tests.building import event, thresholds, volume, write_tables
from tests.traffic import NOTE_BYTES, measure_shuffle_bytes, make_wide_events


def test_events_for_non_red_kris_are_not_shuffled(spark, tmp_path, as_if_large):
    incidents = [event(row["root_cause"]) for row in make_wide_events()]
    data_dir = write_tables(
        tmp_path,
        fact_events_raw=[*incidents, event("only", event_type="Complaint")],
        fact_volume_daily=[volume(transactions=10**9)],
        kri_thresholds=thresholds(),
    )
    shuffle_bytes, evidence = measure_shuffle_bytes(
        spark, lambda: red_kri_evidence(spark, data_dir).collect()
    )
    assert [(row.kri_id, row.event_id) for row in evidence] == [("KRI_03", "only")]
    assert 0 < shuffle_bytes < NOTE_BYTES / 4
