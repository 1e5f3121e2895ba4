"""The live feed: publish a fact table to Kafka, or follow the topic into a database table until stopped.

    python -m delayline.feed publish /data/delay_facts.parquet --servers broker:9092
    python -m delayline.feed follow --servers broker:9092 --url jdbc:postgresql://db/streaming --table data \\
        --checkpoint hdfs:///feed/checkpoint --interval "10 seconds" --max-offsets 1000000

Start both through spark-submit with Spark's Kafka connector and the database's JDBC driver on the class path.  The user
and password of the database are read from the environment (``DATABASE_USER``, ``DATABASE_PASSWORD``).
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from delayline.plans.ingest import ingest_topic
from delayline.plans.publish import publish_with_report
from delayline.session import build_session, new_workspace
from delayline.sources.serving import JdbcTable
from delayline.sources.tables import scan_parquet
from delayline.sources.topic import KafkaTopic


def parser() -> argparse.ArgumentParser:
    """The command line's options."""
    main = argparse.ArgumentParser(prog="delayline.feed", description=__doc__.splitlines()[0])
    tasks = main.add_subparsers(dest="task", required=True)
    publish, follow = tasks.add_parser("publish", help="send every fact row"), tasks.add_parser("follow", help="land messages until stopped")
    publish.add_argument("facts", help="Parquet table of facts")
    for task in (publish, follow):
        task.add_argument("--servers", required=True, help="Kafka's bootstrap servers")
        task.add_argument("--topic", default="ingestion_data")
        task.add_argument("--kafka-option", action="append", default=[], metavar="NAME=VALUE", help="any option of the Kafka connector")
    follow.add_argument("--url", required=True, help="JDBC address of the database")
    follow.add_argument("--table", default="data")
    follow.add_argument("--checkpoint", required=True, help="shared folder that remembers what has landed")
    follow.add_argument("--interval", help="how often to look for messages, such as '10 seconds' (default: at once)")
    follow.add_argument("--max-offsets", type=int, help="messages in one micro-batch at most")
    follow.add_argument("--drain", action="store_true", help="stop once all messages of now have landed")
    return main


def topic_of(args: argparse.Namespace) -> KafkaTopic:
    """The topic that the options name."""
    return KafkaTopic(args.servers, args.topic, dict(o.split("=", 1) for o in args.kafka_option))


def table_of(args: argparse.Namespace) -> JdbcTable:
    """The serving table that the options name."""
    login = {"user": os.environ.get("DATABASE_USER"), "password": os.environ.get("DATABASE_PASSWORD")}
    return JdbcTable(args.url, args.table, {k: v for k, v in login.items() if v})


def follow(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """The running query that lands the topic in the serving table."""
    return ingest_topic(spark, topic_of(args), table_of(args), args.checkpoint, available_now=args.drain,
                        max_per_trigger=args.max_offsets, processing_time=args.interval)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(None, f"delayline-{args.task}")
    if args.task == "publish":
        workspace = new_workspace(spark, "publish")
        publish_with_report(scan_parquet(spark, args.facts), topic_of(args), workspace)
        spark.read.parquet(f"{workspace}/delivery_report").show(truncate=False)
    else:
        follow(spark, args).awaitTermination()  # until stopped; a failed batch raises


if __name__ == "__main__":
    main()
