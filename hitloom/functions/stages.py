"""Rules that map hits to stages of the shop funnel."""

import re
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


@dataclass(frozen=True)
class Stage:
    """A funnel stage. A hit matches if it meets any of the conditions; null values never match."""

    name: str
    pages: tuple[str, ...] = ()
    events: tuple[str, ...] = ()
    page_fragments: tuple[str, ...] = ()
    fragments_ignore_case: bool = True
    on_transaction: bool = False

    def matches(self) -> Column:
        """Return a non-null boolean column indicating whether each cleaned hit matches this stage."""
        page = col("page_path")
        conditions = [page.isin(*self.pages), col("event_name").isin(*self.events)]
        if self.on_transaction:
            conditions.append(col("transactions") > 0)
        if self.page_fragments:
            flags = "(?iu)" if self.fragments_ignore_case else ""
            conditions.append(
                page.rlike(flags + "|".join(map(re.escape, self.page_fragments)))
            )
        return coalesce(reduce(or_, conditions), lit(False))


# Page paths and event names for each stage of the shop funnel.
SHOP_FUNNEL = (
    Stage(
        "product_discovery",
        page_fragments=(
            "/brand+redesign",
            "/store.html",
            "/asearch.html",
            "/apparel",
            "/bags",
            "/drinkware",
            "/electronics",
            "/accessories",
            "/office",
            "/shop+by+brand",
        ),
        events=("Product Click", "Quickview Click"),
    ),
    Stage("add_to_cart", pages=("/basket.html",), events=("Add to Cart",)),
    Stage(
        "checkout",
        pages=(
            "/signin.html",
            "/myaccount.html?mode=billingaddress",
            "/myaccount.html?mode=vieworder",
            "/myaccount.html?mode=vieworderdetail",
        ),
    ),
    Stage("purchase", pages=("/ordercompleted.html",), on_transaction=True),
)

# The standard report limits product discovery pages to the main catalog, the storefront and search.
REPORT_FUNNEL = (
    replace(
        SHOP_FUNNEL[0],
        pages=("/store.html", "/asearch.html"),
        page_fragments=("brand+redesign",),
        fragments_ignore_case=False,
    ),
    *SHOP_FUNNEL[1:],
)
