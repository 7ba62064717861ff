"""The friend graph of the users' latest records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.text import clean_tokens
from feedhouse.operators.graph import connected_components, undirected_degree
from feedhouse.operators.influence import page_rank
from feedhouse.plans.records import latest_user_records, user_friend_edges
from feedhouse.sources.feeds import Feeds


def friend_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    return user_friend_edges(latest_user_records(Feeds(spark, feed_dir).user))


def user_friend_degree_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    deg = undirected_degree(friend_edges(spark, feed_dir), "user_id", "friend_id")
    return deg.select(F.col("vertex").alias("user_id"), "degree")


def friend_graph_components_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    cc = connected_components(friend_edges(spark, feed_dir), "user_id", "friend_id")
    return cc.select(F.col("vertex").alias("user_id"), F.col("component").alias("component_id"))


def friend_influence(latest_users: DataFrame) -> DataFrame:
    """PageRank of every user in the friend graph: being listed by influential users counts more."""
    others = F.filter(clean_tokens("friends", distinct=True), lambda f: f != F.col("user_id"))
    ranks = page_rank(latest_users.select("user_id", others.alias("friends")), "user_id", "friends")
    return ranks.withColumnRenamed("rank", "influence")


def friend_influence_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return friend_influence(latest_user_records(Feeds(spark, feed_dir).user))
