"""Expected results for views and business metrics."""

from collections import defaultdict
from datetime import date
from functools import partial

from tests.support import rules
from tests.support.models.base import DatasetModel, group_by, drop_nulls, sum_or_none


class ViewQueriesMixin(DatasetModel):
    def flatten_metadata(self):
        return self.flat_parent

    def flatten_chosen_members(self):
        for row in self.parent:
            get_field = partial(rules.member, row.event_metadata)
            basket = get_field("basket")
            first_item = (
                rules.JsonValue(basket[0])
                if isinstance(basket, list) and basket
                else None
            )
            yield (
                *row[:5],
                get_field("channel"),
                get_field("device", "os"),
                rules.as_integer(get_field("device", "app", "build")),
                rules.member(first_item, "sku"),
                get_field("referrer", "from", "page"),
                rules.as_float(get_field("session_duration")),
                rules.as_integer(get_field("user_id")),
                row.event_metadata,
            )

    def view_germany_events(self):
        return [row for row in self.flat_parent if row.country == "DE"]

    def view_recent_signups(self):
        return [
            (*row[:3], *row[4:7], row.event_metadata)
            for row in self.flat_parent
            if row.event_type == "signup"
        ]

    def view_recent_signups_7d(self):
        recent_events = [
            row
            for row in self.flat_parent
            if (row.event_date or date.min) >= date(2025, 2, 22)
        ]
        return [
            (*row[:5], row.event_metadata, *row[5:7])
            for row in recent_events
            if row.event_type == "signup"
        ]

    def view_date_range_unflattened(self):
        return [
            row[:6]
            for row in self.parent
            if date(2025, 1, 1) <= (row.event_date or date.min) <= date(2025, 1, 31)
        ]

    def view_high_value(self):
        return [row for row in self.flat_parent if (row.amount or 0) > 100]

    def view_set_counts(self):
        def get_session_duration(row):
            return (
                rules.as_float(rules.member(row.event_metadata, "session_duration"))
                or 0
            )

        filters = {
            "US_EVENTS": lambda row: row.country == "US",
            "FR_EVENTS": lambda row: row.country == "FR",
            "ALL_PURCHASES": lambda row: row.event_type == "purchase",
            "ALL_SIGNUPS": lambda row: row.event_type == "signup",
            "RECENT_EVENTS": lambda row: (row.event_date or date.min)
            >= date(2025, 1, 5),
            "LONG_SESSIONS": lambda row: get_session_duration(row) > 30,
            "DE_SIGNUPS": lambda row: row.country == "DE"
            and row.event_type == "signup",
            "US_HIGH_VALUE": lambda row: row.country == "US" and (row.amount or 0) > 50,
        }
        for name, predicate in filters.items():
            user_ids = [row.user_id for row in self.flat_parent if predicate(row)]
            yield name, len(user_ids), len(set(drop_nulls(user_ids)))

    def view_over_other_table(self):
        purchases = [
            row for row in self.table("events") if row.event_type == "purchase"
        ]
        return [
            row
            for row in purchases
            if (rules.as_float(rules.member(rules.to_json(row.props), "k")) or 0) > 50
        ]

    def adhoc_sql(self):
        signup_user_ids = set(
            drop_nulls(
                row.user_id for row in self.flat_parent if row.event_type == "signup"
            )
        )
        high_value_purchases = [
            row for row in self.view_high_value() if row.event_type == "purchase"
        ]
        for group_key, rows in group_by(
            high_value_purchases,
            lambda row: (row.country, rules.member(row.event_metadata, "channel")),
        ).items():
            yield (
                *group_key,
                len(rows),
                sum(row.user_id in signup_user_ids for row in rows),
                max(row.amount for row in rows),
            )

    def daily_country_summary(self):
        for group_key, rows in group_by(
            self.flat_parent, lambda row: (row.event_date, row.country)
        ).items():
            by_type = group_by(rows, lambda row: row.event_type)
            user_ids = set(drop_nulls(row.user_id for row in rows))
            durations = drop_nulls(row.session_duration for row in by_type["signup"])
            counts = (
                len(rows),
                len(by_type["signup"]),
                len(by_type["purchase"]),
                len(user_ids),
            )
            revenue = sum_or_none(row.amount for row in by_type["purchase"])
            yield *group_key, *counts, revenue, (
                sum(durations) / len(durations) if durations else None
            )

    def signup_conversion(self):
        cohorts = defaultdict(list)
        valid_events = [
            row
            for row in self.flat_parent
            if row.user_id is not None and row.event_date
        ]
        for rows in group_by(valid_events, lambda row: row.user_id).values():
            if signup_date := min(
                (row.event_date for row in rows if row.event_type == "signup"),
                default=None,
            ):
                days_to_purchase = [
                    (row.event_date - signup_date).days
                    for row in rows
                    if row.event_type == "purchase"
                ]
                cohorts[signup_date].append(
                    any(0 <= days <= 7 for days in days_to_purchase)
                )
        return [
            (
                cohort_date,
                len(conversion_flags),
                sum(conversion_flags),
                sum(conversion_flags) / len(conversion_flags),
            )
            for cohort_date, conversion_flags in cohorts.items()
        ]

    def top_spenders_by_country(self):
        valid_events = [
            row
            for row in self.flat_parent
            if None not in (row.country, row.user_id, row.amount)
        ]
        purchases = [row for row in valid_events if row.event_type == "purchase"]
        for country, rows in group_by(purchases, lambda row: row.country).items():
            purchases_by_user = group_by(rows, lambda row: row.user_id)
            ranking = sorted(
                (-sum(rules.cents(row.amount) for row in user_purchases), user_id)
                for user_id, user_purchases in purchases_by_user.items()
            )
            for rank, (negated_cents, user_id) in enumerate(ranking[:10], 1):
                yield country, rank, user_id, len(
                    purchases_by_user[user_id]
                ), -negated_cents / 100
