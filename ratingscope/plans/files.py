"""From JSON Lines files to stored column groups: the whole dataset job for one entity.

Files are sorted to feeds by their paths before anything is read, so a wrong
file stops the job at once. The nested dataset is stored first, the features
are taken from that stored copy, and both are served as one view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.operators.nesting import business_dataset, user_dataset
from ratingscope.plans.datasets import build_business_features, build_user_features, business_client, user_client
from ratingscope.plans.landing import ENTITY_KINDS
from ratingscope.sources.column_groups import write_column_group
from ratingscope.sources.landing import ingest_feeds, route_paths
from ratingscope.sources.storage import exists

# Per entity: how to nest its feeds, store its features and serve both.
STEPS = {"business": (business_dataset, build_business_features, business_client),
         "user": (user_dataset, build_user_features, user_client)}


class ForeignFeed(ValueError):
    """A file of a feed that the entity's dataset has no use for."""


def build_view_from_files(spark: SparkSession, paths: list[str], entity: str, target: str,
                          kinds: dict[str, str] | None = None) -> DataFrame:
    """Store `<target>/dataset` and `<target>/features` of `entity` (business or user) and return their view.

    Several files of one kind form one feed. The entity's own feed must be among
    the files; other feeds may be missing, and their lists are NULL. `kinds`
    names the kind of files whose path doesn't tell it. `target` must not exist.
    """
    own, *_ = used = ENTITY_KINDS[entity]
    routed = route_paths(paths, kinds)
    for kind, files in routed.items():
        if kind not in used:
            raise ForeignFeed(f"{files[0]} is a {kind} file, which the {entity} dataset does not use")
    if own not in routed:
        raise ValueError(f"the {entity} dataset needs a {own} file")
    if exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    nest, store_features, view = STEPS[entity]
    feeds = ingest_feeds(spark, paths, kinds)
    dataset = write_column_group(nest(*[feeds.get(kind) for kind in used]), f"{target}/dataset")
    return view(spark, dataset, store_features(spark, dataset, f"{target}/features"))
