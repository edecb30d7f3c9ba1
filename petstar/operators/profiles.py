"""What customers said about themselves, and when: the history of their profiles, the
profile valid on the day of each sale, and accounts that belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.money import exact_sum
from petstar.operators.components import connected_components
from petstar.sinks.tables import written

PROFILE = ["first_name", "last_name", "birth_date", "country", "postal_code"]


# -- history -------------------------------------------------------------------

def profile_history(saves: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a customer's profile stayed the same, from the
    profile's ``saves``. The last save of a day counts. ``valid_to`` is the last day of
    the run, null for the current one.

    Saves are reduced to one for each customer and day before they are ordered."""
    last = F.max_by(F.struct(*PROFILE), F.struct("changed_at", "change_no")).alias("profile")
    days = saves.groupBy("customer_email", F.to_date("changed_at").alias("valid_from")).agg(last)
    of_customer = Window.partitionBy("customer_email").orderBy("valid_from")
    # The struct is null only where there is no day before.
    days = days.withColumn("before", F.lag("profile").over(of_customer))
    runs = days.where(F.col("before").isNull() | ~F.col("profile").eqNullSafe(F.col("before")))
    until = F.date_sub(F.lead("valid_from").over(of_customer), 1)
    return runs.select("customer_email", "valid_from", until.alias("valid_to"), "profile.*")


def sales_with_profiles(sales: DataFrame, history: DataFrame) -> DataFrame:
    """``sales`` (with customer_email and sale_date) with the profile valid on their
    day: the columns of ``PROFILE`` and ``valid_from``, null for sales before a
    customer's first save and for those without customer or date.

    A customer's days with sales are put in line with the days on which profiles begin,
    and take over the last one before. So no sale meets more than one profile, and a
    customer has at most two rows for each day."""
    days = sales.select("customer_email", F.col("sale_date").alias("day")).dropna().distinct()
    begins = history.select("customer_email", F.col("valid_from").alias("day"), F.col("valid_from").alias("begun"), F.struct(*PROFILE).alias("profile"))
    both = days.withColumns({"begun": F.lit(None).cast("date"), "profile": F.lit(None).cast(begins.schema["profile"].dataType)}).unionByName(begins)
    upto = Window.partitionBy("customer_email").orderBy("day", F.col("begun").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    valid = both.select(
        "customer_email", F.col("day").alias("sale_date"), "begun", *(F.last(c, ignorenulls=True).over(upto).alias(name) for c, name in (("begun", "valid_from"), ("profile", "valid")))
    )
    found = valid.where("begun IS NULL AND valid_from IS NOT NULL").select("customer_email", "sale_date", "valid_from", *(F.col(f"valid.{c}").alias(c) for c in PROFILE))
    return sales.join(found, ["customer_email", "sale_date"], "left")


def history_with_sales(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Each run of ``history`` with the number and revenue of the sales in it; ``sales``
    as ``sales_with_profiles`` gives them."""
    found = sales.where("valid_from IS NOT NULL").groupBy("customer_email", "valid_from").agg(
        F.count("*").alias("sales_count"), exact_sum(F.col("sale_total_price")).cast("double").alias("revenue")
    )
    joined = history.join(found, ["customer_email", "valid_from"], "left")
    return joined.select(*history.columns, F.coalesce("sales_count", F.lit(0)).alias("sales_count"), "revenue")


# -- one person, several accounts ----------------------------------------------

#: Names of more characters are compared by their parts.
SHORT_NAME = 40


def _shortened(name: Column, times: int) -> Column:
    """All that is left of a name after removing up to so many characters."""
    forms = F.array(name)
    for _ in range(times):

        def without_one(form: Column) -> Column:
            places = F.when(F.length(form) > 0, F.sequence(F.lit(1), F.length(form))).otherwise(F.array().cast("array<int>"))
            return F.transform(places, lambda i: F.concat(F.substr(form, F.lit(1), i - 1), F.substr(form, i + 1)))

        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, without_one))))
    return forms


def _parts(name: Column, parts: int, edits: int = 0) -> Column:
    """The equal parts of a name, each with the name's length and its number. With
    ``edits``, all texts in it that may be such parts of a name so many edits away."""
    near = F.sequence(F.lit(-edits), F.lit(edits))

    def part(length: Column, number: Column, shift: Column) -> Column:
        start = F.floor(length * number / parts).cast("int")
        end = F.floor(length * (number + 1) / parts).cast("int")
        return F.concat_ws("|", length, number, F.substr(name, F.greatest(start + shift, F.lit(0)) + 1, end - start))

    def of_length(more: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(parts - 1))
        return F.flatten(F.transform(numbers, lambda number: F.transform(near, lambda shift: part(F.length(name) + more, number, shift))))

    return F.array_distinct(F.flatten(F.transform(near, of_length)))


def similar_names(people: DataFrame, max_edits: int) -> DataFrame:
    """Pairs (a, b) of different ``people`` (person, born, name; each born and name
    once) with the same date of birth whose names are at most ``max_edits`` edits apart.

    Names so close have a common form after removing as many characters from each. Long
    names, which have too many such forms, share one of ``max_edits`` + 1 equal parts,
    moved by no more than the edits. Only names that meet in this way are compared, so a
    date that many give without being born on it makes no pairs of all of them.

    There are a hundred forms to a name, so only their hashes and the people's numbers
    are joined. Names and dates are compared for the pairs that meet. As the forms take
    much more room than the people they come from, they are never broadcast, and people
    are spread over as many tasks as a shuffle has."""
    tasks = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = written(people.repartition(tasks).select(F.monotonically_increasing_id().alias("number"), "person", "born", "name"), "numbered-people")
    size = F.length("name")

    def hashed(some: DataFrame, forms: Column) -> DataFrame:
        return some.select("number", "born", F.explode(forms).alias("form")).select("number", F.xxhash64("born", "form").alias("form"))

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        sides = [side.select("form", F.col("number").alias(n)) for side, n in ((left, "a"), (right, "b"))]
        return sides[0].join(sides[1].hint("merge"), "form").where("a < b").select("a", "b")

    forms = hashed(numbered.where(size <= SHORT_NAME + max_edits), _shortened(F.col("name"), max_edits))
    long = numbered.where(size > SHORT_NAME)
    of_parts = [hashed(long, x) for x in (_parts(F.col("name"), max_edits + 1), _parts(F.col("name"), max_edits + 1, max_edits))]
    pairs = reduce(DataFrame.union, [met(forms, forms), met(*of_parts), met(*reversed(of_parts))]).distinct()
    for side in ("a", "b"):
        named = numbered.select(F.col("number").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("person", "born", "name")))
        pairs = pairs.join(named, side)
    close = (F.col("born_a") == F.col("born_b")) & (F.levenshtein("name_a", "name_b") <= max_edits)
    return pairs.where(close).select(F.least("person_a", "person_b").alias("a"), F.greatest("person_a", "person_b").alias("b"))


def customer_matches(saves: DataFrame, max_edits: int = 2) -> DataFrame:
    """Each account with the first account of its person and the person's number of
    accounts. Accounts are linked if their latest profiles have the same date of birth
    and names that differ by at most ``max_edits`` characters inserted, deleted or
    replaced, whatever their case; a person is what links connect. Accounts without a
    name or a date of birth are linked to none."""
    latest = F.max_by(F.struct(*PROFILE), F.struct("changed_at", "change_no")).alias("profile")
    name = F.concat_ws(" ", *(F.lower(F.trim(f"profile.{c}")) for c in ("first_name", "last_name")))
    known = F.col("profile.first_name").isNotNull() & F.col("profile.last_name").isNotNull() & F.col("profile.birth_date").isNotNull()
    accounts = written(
        saves.groupBy("customer_email").agg(latest).select("customer_email", F.when(known, F.col("profile.birth_date")).alias("born"), F.when(known, name).alias("name")),
        "accounts",
    )
    # Accounts with the same name and date are one, named by the first of them.
    people = written(accounts.dropna().groupBy("born", "name").agg(F.min("customer_email").alias("person")), "people")
    groups = connected_components(similar_names(people, max_edits))
    named = people.join(groups, people["person"] == groups["node"], "left").select("born", "name", F.coalesce("component", "person").alias("person_email"))
    found = accounts.join(named, ["born", "name"], "left").select("customer_email", F.coalesce("person_email", "customer_email").alias("person_email"))
    counts = found.groupBy("person_email").agg(F.count("*").alias("accounts"))
    return found.join(counts, "person_email").select("customer_email", "person_email", "accounts")
