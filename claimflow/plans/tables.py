"""The five loaded claims tables, as one bundle the reports read from.

``ClaimsTables.from_feeds`` derives them from the raw feeds with the load
rules (no storage needed); ``ClaimsTables.from_store`` reads tables a load
wrote. Either way every table is a lazy DataFrame, so a report reads only
the tables and columns it uses.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimflow.functions.text import with_packed_keys
from claimflow.plans import load
from claimflow.sources import feeds


class ClaimsTables:
    """Lazily built claims tables: each is planned on first use only.

    A builder may be given the columns that are wanted; it may return more.
    """

    TABLES = ("claims_master", "claims_payment", "policy_premium", "claim_details", "procedure_codes")

    def __init__(self, builders: dict[str, Callable[..., DataFrame]], raw: dict[str, DataFrame] | None = None):
        self._builders = builders
        self._built: dict[tuple[str, ...], DataFrame] = {}
        self.raw = dict(raw or {})

    def _table(self, name: str, *columns: str) -> DataFrame:
        if (name, *columns) not in self._built:
            self._built[name, *columns] = self._builders[name](*([columns] if columns else []))
        return self._built[name, *columns]

    def select(self, name: str, *columns: str) -> DataFrame:
        """Some columns of a table. Derived from feeds, the others are neither read nor parsed."""
        return self._table(name, *columns).select(*columns)

    @property
    def claims_master(self) -> DataFrame:
        return self._table("claims_master")

    @property
    def claims_payment(self) -> DataFrame:
        return self._table("claims_payment")

    @property
    def policy_premium(self) -> DataFrame:
        return self._table("policy_premium")

    @property
    def claim_details(self) -> DataFrame:
        return self._table("claim_details")

    @property
    def procedure_codes(self) -> DataFrame:
        return self._table("procedure_codes")

    @classmethod
    def from_feeds(cls, spark: SparkSession, root: str) -> "ClaimsTables":
        raw = {name: feeds.read_feed(spark, root, name) for name in feeds.FEED_COLUMNS}
        return cls.from_raw(raw)

    @classmethod
    def from_raw(cls, raw: dict[str, DataFrame]) -> "ClaimsTables":
        docs = raw[feeds.CLAIM_DOCUMENTS]
        return cls({
            "claims_master": partial(load.load_claims_master, raw[feeds.CLAIM_RECORDS]),
            "claims_payment": partial(load.load_claims_payment, raw[feeds.PAYMENT_RECORDS]),
            "policy_premium": partial(load.load_policy_premium, raw[feeds.PREMIUM_RECORDS]),
            "claim_details": partial(load.load_claim_details, docs),
            "procedure_codes": lambda: load.load_procedure_codes(docs),
        }, raw)

    @classmethod
    def from_store(cls, store, packed_keys: bool = False) -> "ClaimsTables":
        """The tables a load wrote into a ``TableStore``, with keys as texts or as ``with_packed_keys`` has them."""
        keyed = with_packed_keys if packed_keys else lambda table: table
        return cls({
            "claims_master": lambda *_: keyed(store.read("claims_master")),
            "claims_payment": lambda *_: keyed(store.read("claims_payment")),
            "policy_premium": lambda *_: keyed(store.read("policy_premium")),
            "claim_details": lambda *_: keyed(store.read("claim_details")),
            "procedure_codes": lambda: keyed(store.read_appended("procedure_codes")),
        })
