"""Topics kept as one file or as a folder, and where a stream starts."""

from pyspark.sql import functions as F

from textcurrent.plans import feed, topics
from textcurrent.sources.topics import TopicSource
from textcurrent.streaming import jobs


def test_topic_as_folder_equals_topic_as_file(spark, sf001, scratch_dir):
    log = TopicSource.log_table(sf001).read(spark)
    log.repartition(3).write.parquet(f"{scratch_dir}/topic_log.parquet")
    folder = TopicSource.log_table(scratch_dir)
    assert folder.read(spark).exceptAll(log).count() == 0 and folder.read(spark).count() == log.count()
    one, many = (jobs.relay_tagged_topic(spark, d) for d in (sf001, scratch_dir))
    assert many.count() > 0 and many.exceptAll(one).count() == one.exceptAll(many).count() == 0


def test_latest_leaves_out_the_history(spark, sf001):
    assert jobs.subscribe_topic_stream(spark, sf001, topics.RAW, starting="latest").count() == 0
    assert jobs.subscribe_topic_stream(spark, sf001, topics.RAW).count() > 0


def test_kafka_fails_on_lost_data_unless_told_otherwise():
    assert "failOnDataLoss" not in TopicSource("host:1", "kafka").kafka_options("t")
    given = TopicSource("host:1", "kafka", options={"failOnDataLoss": "false"})
    assert given.kafka_options("t")["failOnDataLoss"] == "false"


def test_csv_line_tells_null_from_empty(spark, scratch_dir):
    rows = [(0, 1, "", None), (0, 2, None, ""), (0, 3, 'a "b", c\nd ', " "),
            (0, 4, "a\r\nb\rc\n", "\x00"), (0, 5, "\x00x\\", "\r")]
    given = spark.createDataFrame(rows, jobs.PAIR_CSV_SCHEMA)
    given.select(jobs.csv_line(*given.columns)).write.text(f"{scratch_dir}/pairs")
    assert sorted(map(tuple, jobs.read_pairs_csv(spark, f"{scratch_dir}/pairs").collect()),
                  key=lambda r: r[1]) == rows


def test_record_with_an_empty_first_field(spark):
    fields = spark.range(1).select(feed.split_fields(F.lit(',"1","d",q,"","x ""y"""'))).first()[0]
    assert fields == ["", "1", "d", "q", "", 'x "y"']
