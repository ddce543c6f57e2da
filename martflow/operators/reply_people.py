"""People in the bodies of search replies: who is listed, and bodies without some of them.

Bodies are read as variants, so fields of any name and type survive. A body that is no JSON object can't be searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parsed(replies: DataFrame) -> DataFrame:
    """``replies`` with the parsed body as ``_json``, so that all that is read from a body shares one parse."""
    return replies.withColumn("_json", F.try_parse_json("body"))


def _list(path: str) -> Column:
    return F.try_variant_get("_json", path, "array<variant>")


def _field(name: str):
    return lambda element: F.try_variant_get(element, f"$.{name}", "string")


def listed_people(replies: DataFrame) -> DataFrame:
    """(response_id, user_id, posts, users): how often each person is the author of a post and a listed user, per response_id."""
    authors = F.transform(_list("$.data"), lambda p: F.struct(_field("author_id")(p).alias("user_id"), F.lit(1).alias("posts"), F.lit(0).alias("users")))
    users = F.transform(_list("$.includes.users"), lambda u: F.struct(_field("id")(u).alias("user_id"), F.lit(0).alias("posts"), F.lit(1).alias("users")))
    none = F.array().cast("array<struct<user_id: string, posts: int, users: int>>")
    people = _parsed(replies).select("response_id", F.inline(F.concat(F.coalesce(authors, none), F.coalesce(users, none))))
    return people.where("user_id IS NOT NULL").groupBy("response_id", "user_id").agg(F.sum("posts").alias("posts"), F.sum("users").alias("users"))


def without_people(replies: DataFrame, people: DataFrame) -> DataFrame:
    """``replies`` without the posts and user entries of ``people`` (response_id, user_id).

    Bodies that list none of them keep their text, and bodies that are no JSON object become null.
    """
    gone = people.groupBy(F.col("response_id").alias("_reply")).agg(F.collect_set("user_id").alias("_gone"))
    joined = _parsed(replies.join(gone, F.col("response_id").eqNullSafe(F.col("_reply")), "left"))

    def kept(path: str, field: str) -> Column:
        stay = F.filter(_list(path), lambda e: ~F.coalesce(F.array_contains("_gone", _field(field)(e)), F.lit(False)))
        return F.to_variant_object(stay)

    def replaced(path: str, key: str, new: Column) -> Column:
        """The object at ``path`` with another value for ``key``, if it has one."""
        fields = F.try_variant_get("_json", path, "map<string,variant>")
        return F.transform_values(fields, lambda k, v: F.when(k == key, F.coalesce(new, v)).otherwise(v))

    includes = F.to_variant_object(replaced("$.includes", "users", kept("$.includes.users", "id")))
    body = F.transform_values(replaced("$", "data", kept("$.data", "author_id")), lambda k, v: F.when(k == "includes", F.coalesce(includes, v)).otherwise(v))
    is_object = F.try_variant_get("_json", "$", "map<string,variant>").isNotNull()
    new = F.when(is_object, F.when(F.col("_gone").isNull(), F.col("body")).otherwise(F.to_json(F.to_variant_object(body))))
    return joined.withColumn("body", new).select(*replies.columns)
