"""The shared inputs of the jobs, built lazily from a data folder.

``Inputs`` reads each table once per job and derives the common frames:
deduplicated posts and comments, assigned categories, cleaned and scored
text.  Nothing is computed until a job asks for it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text, combine_text
from threadlens.operators.prepare import dedup_comments, dedup_posts
from threadlens.operators.sentiment import score_comments, score_posts
from threadlens.operators.taxonomy import assign_category
from threadlens.operators.words import load_word_lists
from threadlens.sources.tables import read_table


class Inputs:
    """Tables of one data folder and the frames every job builds from them.

    ``tables`` replaces tables of the folder, such as snapshots that another job wrote.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._tables = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @property
    def taxonomy(self) -> DataFrame:
        return self.table("taxonomy")

    @cached_property
    def all_lists(self):
        """Every word list, read in one job: embedded when small enough, else as tables."""
        return load_word_lists(
            stopwords=self.table("stopwords"), nouns=self.table("nouns"), exceptions=self.table("noun_exceptions"),
            lexicon=self.table("lexicon"), modifiers=self.table("modifiers"),
        )

    @property
    def sentiment_lists(self):
        """The lists the sentiment jobs read (lexicon and modifiers)."""
        return self.all_lists

    @property
    def token_lists(self):
        """The lists the token jobs read (stop words, nouns, irregular plurals)."""
        return self.all_lists

    @cached_property
    def posts(self) -> DataFrame:
        """One preferred snapshot per post id, usable times only."""
        return dedup_posts(self.table("post_snapshots"))

    @cached_property
    def comments(self) -> DataFrame:
        """One preferred snapshot per comment id, usable times only."""
        return dedup_comments(self.table("comment_snapshots"))

    @cached_property
    def categorized_posts(self) -> DataFrame:
        """Posts with ``category`` assigned from the taxonomy; ``stored_category`` kept."""
        return assign_category(self.posts.withColumn("stored_category", F.col("category")), self.taxonomy)

    def scored_posts(self, categorized: bool = True) -> DataFrame:
        """Posts with ``full_clean_text`` and the five sentiment columns."""
        base = self.categorized_posts if categorized else self.posts
        return score_posts(base.withColumn("full_clean_text", combine_text("title", "selftext")), self.sentiment_lists)

    def scored_comments(self) -> DataFrame:
        """Comments with ``clean_body`` and sentiment (NULL for an empty body)."""
        return score_comments(self.comments.withColumn("clean_body", clean_text("body")), self.sentiment_lists)
