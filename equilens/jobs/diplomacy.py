"""Appointment reports as jobs over a folder of input tables.

Each job reads the clean postings (see ``common.clean_postings``) and runs
one analysis of ``equilens.plans.diplomacy``.
"""

from pyspark.sql import DataFrame, SparkSession

from equilens.jobs.common import clean_postings
from equilens.plans import careers, diplomacy, policy
from equilens.sources.tables import read_table


def gender_count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings per report year and gender label (Male, Female, Unknown)."""
    return diplomacy.gender_count_by_year(clean_postings(spark, tables_dir))


def gender_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female and male share of each year's postings; unknown gender stays in the denominator."""
    return diplomacy.gender_share_by_year(clean_postings(spark, tables_dir))


def gender_distribution_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per year and gender label with the label's share of the year."""
    return diplomacy.gender_distribution_by_year(clean_postings(spark, tables_dir))


def diplomat_distribution_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly gender distribution, with each posting counted as a diplomat."""
    return diplomacy.diplomat_distribution_by_year(clean_postings(spark, tables_dir))


def peak_female_main_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report year with the highest female share among main assignments."""
    return diplomacy.peak_female_main_year(clean_postings(spark, tables_dir))


def ffp_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each year's postings sent by and sent to countries with a feminist foreign policy."""
    return diplomacy.ffp_share_by_year(clean_postings(spark, tables_dir))


def female_share_by_sender_ffp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of postings per stored sender feminist-foreign-policy flag."""
    return diplomacy.female_share_by_sender_ffp(clean_postings(spark, tables_dir))


def female_share_by_receiver_ffp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of postings per stored receiver feminist-foreign-policy flag."""
    return diplomacy.female_share_by_receiver_ffp(clean_postings(spark, tables_dir))


def gender_gap_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly female and male shares and the gap between them, NULL where a gender is absent."""
    return diplomacy.gender_gap_by_year(clean_postings(spark, tables_dir))


def gender_gap_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly gender gap and its change from the previous report year present."""
    return diplomacy.gender_gap_change(clean_postings(spark, tables_dir))


def female_main_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of main assignments per year and its growth in points over the previous year present."""
    return diplomacy.female_main_growth(clean_postings(spark, tables_dir))


def female_main_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of main assignments per report year."""
    return diplomacy.female_main_share_by_year(clean_postings(spark, tables_dir))


def female_share_trend_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report years whose female share fell by a point or more right after having risen."""
    return diplomacy.female_share_trend_drops(clean_postings(spark, tables_dir))


def female_share_by_sender_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of postings per sending region, all gender codes in the denominator."""
    return diplomacy.female_share_by_sender_region(clean_postings(spark, tables_dir))


def female_share_by_receiver_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of postings per receiving region, all gender codes in the denominator."""
    return diplomacy.female_share_by_receiver_region(clean_postings(spark, tables_dir))


def gender_share_by_sender_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female and male shares per report year and sending region."""
    return diplomacy.gender_share_by_sender_region_year(clean_postings(spark, tables_dir))


def gender_share_by_receiver_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female and male shares per report year and receiving region."""
    return diplomacy.gender_share_by_receiver_region_year(clean_postings(spark, tables_dir))


def gender_gap_by_sender_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share, male share and gender gap per sending region."""
    return diplomacy.gender_gap_by_sender_region(clean_postings(spark, tables_dir))


def gender_gap_by_receiver_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share, male share and gender gap per receiving region."""
    return diplomacy.gender_gap_by_receiver_region(clean_postings(spark, tables_dir))


def female_share_by_sender_region_ffp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share sent per sending region and sender policy status (grouped by the stored flag)."""
    return diplomacy.female_share_by_sender_region_ffp(clean_postings(spark, tables_dir))


def female_share_by_receiver_region_ffp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share received per receiving region and receiver policy status (grouped by the stored flag)."""
    return diplomacy.female_share_by_receiver_region_ffp(clean_postings(spark, tables_dir))


def middle_east_gap_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly shares and gender gap of postings sent from the Middle East."""
    return diplomacy.region_gap_by_year(clean_postings(spark, tables_dir), regions=("Middle East",))


def nordic_gap_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly shares and gender gap of postings sent from the Nordic countries."""
    return diplomacy.region_gap_by_year(clean_postings(spark, tables_dir),
                                        regions=("Nordic countries",))


def region_gap_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly shares and gender gap of the Middle East and the Nordic countries as senders."""
    return diplomacy.region_gap_by_year(clean_postings(spark, tables_dir))


def female_share_by_sender_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share per sending country as stored, NULL for countries that sent no women."""
    return diplomacy.female_share_by_sender_country(clean_postings(spark, tables_dir))


def female_share_by_receiver_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share per receiving country as stored, NULL for countries that received no women."""
    return diplomacy.female_share_by_receiver_country(clean_postings(spark, tables_dir))


def female_share_by_sender_country_ffp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share per sending country and its policy status (grouped by the stored flag)."""
    return diplomacy.female_share_by_sender_country_ffp(clean_postings(spark, tables_dir))


def female_share_by_receiver_country_ffp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share per receiving country and its policy status (grouped by the stored flag)."""
    return diplomacy.female_share_by_receiver_country_ffp(clean_postings(spark, tables_dir))


def top_senders_with_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten senders with the highest female share, each with the receiver of most of its women."""
    return diplomacy.top_senders_with_destination(clean_postings(spark, tables_dir))


def sent_vs_received_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the female share of postings it sends and of postings it receives."""
    return diplomacy.sent_vs_received_by_country(clean_postings(spark, tables_dir))


def parliament_share_by_ffp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean share of women in parliament behind postings, per sender policy flag."""
    return diplomacy.parliament_share_by_ffp(clean_postings(spark, tables_dir))


def gender_share_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female and male shares per diplomatic title."""
    return diplomacy.gender_share_by_title(clean_postings(spark, tables_dir))


def female_share_by_title_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share per report year and diplomatic title."""
    return diplomacy.female_share_by_title_year(clean_postings(spark, tables_dir))


def female_share_by_sender_region_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and female share per sending region and diplomatic title."""
    return diplomacy.female_share_by_sender_region_title(clean_postings(spark, tables_dir))


def female_ambassador_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of ambassadors (title 3) per report year."""
    return diplomacy.female_share_for_title_by_year(clean_postings(spark, tables_dir), 3)


def female_acting_ambassador_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of acting ambassadors (title 97) per report year."""
    return diplomacy.female_share_for_title_by_year(clean_postings(spark, tables_dir), 97)


def female_minister_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of ministers and internuncios (title 2) per report year."""
    return diplomacy.female_share_for_title_by_year(clean_postings(spark, tables_dir), 2)


def female_charge_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share of chargés d'affaires (title 1) per report year."""
    return diplomacy.female_share_for_title_by_year(clean_postings(spark, tables_dir), 1)


def female_share_by_rank_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share per year for ambassadors, acting ambassadors, ministers and chargés d'affaires."""
    return diplomacy.female_share_by_rank_year(clean_postings(spark, tables_dir))


def female_share_title_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per year with the female share of each of five ranks as columns."""
    return diplomacy.female_share_title_pivot(clean_postings(spark, tables_dir))


def female_share_by_rank_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female share per year in each tier of the diplomatic hierarchy (the glass ceiling)."""
    return diplomacy.female_share_by_rank_tier(clean_postings(spark, tables_dir))


def top_title_by_sender_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent diplomatic title per sending region."""
    return diplomacy.top_title_by_sender_region(clean_postings(spark, tables_dir))


def female_region_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Women posted from each sending region to each receiving region, per title."""
    return diplomacy.female_region_flows(clean_postings(spark, tables_dir))


def audit_posting_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or unlisted gender, region and title codes with the rows each codebook join drops."""
    return diplomacy.audit_posting_codes(clean_postings(spark, tables_dir))


def audit_posting_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings breaking NOT NULL or field-length rules, counted per rule and column."""
    return diplomacy.audit_posting_constraints(clean_postings(spark, tables_dir))


def posting_dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row count and distinct row count of the postings, in one row."""
    return diplomacy.dedup_counts(read_table(spark, tables_dir, "postings"),
                                  clean_postings(spark, tables_dir))


def preview_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten raw postings rows, to inspect a load."""
    return diplomacy.preview(read_table(spark, tables_dir, "postings"))


def audit_posting_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender and receiver codes checked against the country codebook, rows per problem."""
    return diplomacy.audit_posting_countries(clean_postings(spark, tables_dir),
                                             read_table(spark, tables_dir, "countries"))


def decode_postings_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean posting with region labels and codebook country names, unmatched kept."""
    return diplomacy.decode_postings_keep_unmatched(clean_postings(spark, tables_dir),
                                                    read_table(spark, tables_dir, "countries"))


def unique_postings_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and distinct sender-receiver-title tuples per decade."""
    return diplomacy.unique_postings_by_interval(clean_postings(spark, tables_dir))


def female_share_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and female and male shares per decade."""
    return diplomacy.female_share_by_interval(clean_postings(spark, tables_dir))


def approx_unique_postings_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct sender-receiver-title tuples per decade."""
    return diplomacy.unique_postings_by_interval(clean_postings(spark, tables_dir), approx=True)


def female_share_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's change in the share of women, split by sending country into own change and changed weight."""
    return policy.female_share_change_drivers(clean_postings(spark, tables_dir))


def ffp_adoption_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of women sent before and after adopting a feminist foreign policy, against countries that never did."""
    return policy.ffp_adoption_effect(clean_postings(spark, tables_dir), read_table(spark, tables_dir, "countries"))


def unique_diplomats_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register entries, diplomats as people, and those new to the register, per decade."""
    return careers.unique_diplomats_by_interval(read_table(spark, tables_dir, "diplomat_postings"))


def diplomat_promotions_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many diplomats rise to head of mission, and how fast, by gender and first rank."""
    return careers.diplomat_promotions_by_gender(read_table(spark, tables_dir, "diplomat_postings"))
