from rxcadence.models.experiment import Experiment
from rxcadence.operators.skew import BROADCAST_BYTES_SETTING
from rxcadence.sources.outputs import OutputFolder
from tests.building import session_settings


def test_shards_deduplicate_customer_level_features(spark, tmp_path):
    features = {f"x{n}": f"pmod(hash(id % 400, {n}), 30)" for n in range(40)}
    df = spark.range(40_000).selectExpr(
        "id",
        "id % 400 AS cust_no",
        "id % 2 AS active_flag",
        "'train' AS split",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )
    experiment = Experiment(
        df, list(features), OutputFolder(spark, str(tmp_path)), key=["id"]
    )
    broadcast_limit_conf = {BROADCAST_BYTES_SETTING: str(16 * 40_000)}
    with session_settings(
        spark, broadcast_limit_conf
    ), experiment._sharded() as sharded:
        assert sharded.fits_broadcast()
