"""Wiring: raw feeds to staged tables to the detail layer, as one lazy plan."""

from __future__ import annotations

from functools import cached_property

from larder.plans import staging
from larder.plans.detail import DetailLayer, IdSource, hashed
from larder.sources.raw import Feeds


class StagedFromFeeds:
    """Staged tables a full load of every feed produces, each planned on first use."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @cached_property
    def users(self):
        return staging.stage_user_docs(self.feeds.user_docs)

    @cached_property
    def restaurants(self):
        return staging.stage_restaurant_docs(self.feeds.restaurant_docs)

    @cached_property
    def orders(self):
        return staging.stage_order_docs(self.feeds.order_docs)

    @cached_property
    def order_fields(self):
        return staging.order_fields(self.feeds.order_docs)

    @cached_property
    def bonus_users(self):
        return staging.stage_bonus_users(self.feeds.loyalty_users)

    @cached_property
    def events(self):
        return staging.stage_events(self.feeds.bonus_outbox)

    @cached_property
    def couriers(self):
        return staging.stage_api_couriers(self.feeds.api_pages)

    @cached_property
    def deliveries(self):
        return staging.stage_deliveries(self.feeds.api_pages)


def detail_from_feeds(feeds: Feeds, ids: IdSource = hashed, require_courier: bool = True) -> DetailLayer:
    return DetailLayer(StagedFromFeeds(feeds), ids=ids, require_courier=require_courier)
