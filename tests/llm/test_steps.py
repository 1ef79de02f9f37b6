from contextlib import ExitStack

from auditlake.llm.steps import SMALL_BATCH_SETTINGS, step_settings


def test_overlapping_steps_restore_conf_only_after_last_exit(spark, set_conf):
    ((conf_key, step_value),) = SMALL_BATCH_SETTINGS.items()
    set_conf({conf_key: "1234567"})
    with ExitStack() as first_step:
        first_step.enter_context(step_settings(spark))
        with step_settings(spark):
            first_step.close()
            assert spark.conf.get(conf_key) == step_value
    assert spark.conf.get(conf_key) == "1234567"
