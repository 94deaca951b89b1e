import json

import pytest
from opsfabric.plans import users


def test_restarted_landing_adds_nothing_and_equals_the_batch_parse(spark, small):
    from opsfabric.session import work_folder
    from opsfabric.sources.tables import table_path
    from opsfabric.streaming import user_stream as us

    topic = table_path(small, "user_topic")
    landing, checkpoint = work_folder(spark, "landing"), work_folder(spark, "landing-checkpoint")
    us.land_user_messages(spark, topic, landing, checkpoint)
    first = us.read_landing(spark, landing).count()
    us.land_user_messages(spark, topic, landing, checkpoint)
    landed = sorted((tuple(r) for r in us.read_landing(spark, landing).collect()), key=repr)
    batch = sorted((tuple(r) for r in users.parse_user_messages(spark, small).drop("partition", "offset").collect()),
                   key=repr)
    assert len(landed) == first == len(batch)
    assert landed == batch


def test_checkpoint_inside_landing_is_refused(spark, small):
    from opsfabric.session import work_folder
    from opsfabric.streaming import user_stream as us

    landing = work_folder(spark, "landing")
    with pytest.raises(ValueError, match="checkpoint"):
        us.land_user_messages(spark, small, landing, landing + "/_checkpoint")


def test_producer_restart_publishes_nothing_twice(spark, small):
    from opsfabric.session import work_folder
    from opsfabric.sources.tables import table_path
    from opsfabric.streaming import user_stream as us

    published, rejected = work_folder(spark, "pub"), work_folder(spark, "rej")
    checkpoint = work_folder(spark, "pub-cp")
    us.publish_responses(spark, table_path(small, "user_topic"), published, rejected, checkpoint)
    first = us.read_published(spark, published).count()
    us.publish_responses(spark, table_path(small, "user_topic"), published, rejected, checkpoint)
    again = us.read_published(spark, published)
    assert again.count() == first
    assert again.select("source_partition", "source_offset").distinct().count() == first
    ok = users.skip_bad_records(spark, small).where("status = 'ok'").count()
    rejects = spark.read.parquet(f"{rejected}/batch=*").count()
    assert first == ok and rejects == users.skip_bad_records(spark, small).count() - ok
