"""Tests for company name masking and copy-editing, using synthetic companies and misspelt adverts."""

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from advertmill.operators.copy_editing import copy_edit
from advertmill.operators.current import current_listings
from advertmill.operators.masking import mask_company_names
from advertmill.sources.tables import create_literal_table, read_table

LISTINGS_SCHEMA = (
    "id INT, company STRING, title STRING, location STRING, description STRING"
)


def test_masks_company_name_variants_and_preserves_common_words(spark):
    cases = [
        (
            "Quorvane Group",
            "Quorvane is growing, and QUORVANE GROUP hires.",
            "The hiring company is growing, and the hiring company hires.",
        ),
        (
            "Telbrick Works, Inc.",
            "Join Telbrick Works! We supply Quorvane.",
            "Join the hiring company! We supply the hiring company.",
        ),
        (
            None,
            "We are Quorvaners, unlike Telbrick Works, Inc. staff.",
            "We are the hiring company, unlike the hiring company staff.",
        ),
        ("", "Join Unheard Widgets LLC today", "Join the hiring company today"),
        (
            "Baker & Sons",
            "Baker & Sons needs a Baker.",
            "The hiring company needs a Baker.",
        ),
        ("Fresh Start", "Fresh bread, a fresh start", "Fresh bread, a fresh start"),
        (
            "Elmby Coffee",
            "Work in Elmby with Baker & Sons",
            "Work in Elmby with the hiring company",
        ),
        (
            "Target",
            "At Target, meet a target.",
            "At the hiring company, meet a target.",
        ),
        (
            " ",
            "Target: a fresh start at Fresh Start",
            "Target: a fresh start at the hiring company",
        ),
        (
            "Oak",
            "Friendly Co-workers share a target",
            "Friendly Co-workers share a target",
        ),
        ("A+ Norvick (West) Co.", "Ask Norvick", "Ask the hiring company"),
        (
            "Oak",
            "Like A+ Norvick (West) Co. does, in Elmby, CO",
            "Like the hiring company does, in Elmby, CO",
        ),
        ("Oak", None, None),
    ]
    listings = [
        (i, company, "Baker", "Elmby, CO", text)
        for i, (company, text, _) in enumerate(cases)
    ]
    masked = sorted(
        mask_company_names(
            create_literal_table(spark, listings, LISTINGS_SCHEMA)
        ).collect()
    )
    assert [row.masked for row in masked] == [expected for *_, expected in cases]
    assert (masked[0].n_masked, masked[-1].n_masked) == (2, 0)


def run_masking(spark, listings):
    """Mask (company, title, description) rows and return the descriptions with # for each masked name."""
    rows = [
        (i, company, title, None, text)
        for i, (company, title, text) in enumerate(listings)
    ]
    masked = sorted(
        mask_company_names(create_literal_table(spark, rows, LISTINGS_SCHEMA)).collect()
    )
    return [re.sub("[Tt]he hiring company", "#", row.masked) for row in masked]


def test_masks_abbreviations_long_names_and_companies_not_in_feed(spark):
    cases = [
        ("Quorvane Group", "Quorvane is growing", "# is growing"),
        ("Oak", "We supply Quorvane daily", "We supply # daily"),
        (
            "QXZ Logistics",
            "Ask QXZ, or write to jobs@qxz.example",
            "Ask #, or write to jobs@#.example",
        ),
        ("Oak", "We supply QXZ", "We supply #"),
        ("Oak", "Meet Blue Ridge Mountain Coffee Roasters LLC today", "Meet # today"),
        (
            "Green Vale Hill Tea Traders Ltd",
            "Green Vale, or GVHTT, sells green tea",
            "#, or #, sells green tea",
        ),
        (
            "Oak",
            "Our client Microsoft and Zentrix Logistics Corporation hire",
            "Our client # and # hire",
        ),
        ("Oak", "Ask Yorvex Foods Limited; Yorvex pays well", "Ask #; # pays well"),
        ("The Co", "The Co needs help. The team grows", "# needs help. The team grows"),
        ("Oak", "SHOUT " * 5000, "SHOUT " * 5000),
        (
            "Oak",
            "About The Company: Free Company Car, limited use",
            "About The Company: Free Company Car, limited use",
        ),
    ]
    name_collisions = [
        (f"Quorvane {letter}ex", "Cook", "") for letter in "ABCDEFGHIJ"
    ] + [("Oak", "Quorvane Driver", "")]
    masked = run_masking(
        spark,
        [*((company, "Cook", text) for company, text, _ in cases), *name_collisions],
    )
    assert masked[: len(cases)] == [expected for *_, expected in cases]


WORD_LISTS = st.lists(
    st.sampled_from(
        ["Quorvane", "quorvane", "QXZ", "qxz", "Oak", "oak", "Group", "is"]
    ),
    max_size=4,
)


@given(st.lists(st.tuples(*[WORD_LISTS.map(" ".join)] * 3), min_size=40, max_size=40))
def test_masks_employer_regardless_of_other_listings(spark, other_listings):
    target_listings = [
        ("Quorvane Group", "Quorvane Driver", "Quorvane is growing. Join Quorvane"),
        ("QXZ Oak Ltd", "Cook", "QXZ hires, and so does Oak"),
    ]
    assert run_masking(spark, target_listings + other_listings)[:2] == [
        "# is growing. Join #",
        "# hires, and so does #",
    ]


BOILERPLATE = (
    "We follow a weekly schedule with training and shipping, regardless of marital status. Use the filing machine "
    "daily, keep each compliant record, and wear casual clothes in the warehouse kitchen. Willing hands are welcome."
)


def run_copy_edit(spark, texts, n_others=50):
    listings = [
        (i, None, None, None, text)
        for i, text in enumerate([*texts, *[BOILERPLATE] * n_others])
    ]
    return sorted(
        copy_edit(create_literal_table(spark, listings, LISTINGS_SCHEMA))
        .where(f"id < {len(texts)}")
        .collect()
    )


def test_preserves_valid_words_similar_to_high_frequency_words(spark):
    texts = [
        "Teach martial arts",
        "Use the filling machine daily",
        "Answer each complaint",
        "Study causal inference",
        "Hold a class a operator licence",
    ]
    edited = run_copy_edit(spark, texts, n_others=5000)
    assert [row.edited for row in edited] == texts
    assert [row.suggestions for row in edited] == [
        "",
        "filling>filing",
        "complaint>compliant",
        "",
        "",
    ]


def test_corrects_injected_typos_with_few_false_corrections(spark, sample_dir):
    listings = current_listings(read_table(spark, sample_dir, "listings"))
    clean_texts = sorted(
        row.edited
        for row in copy_edit(listings).where("length(edited) > 200").collect()
    )
    rng = random.Random(0)
    noisy_texts = list(clean_texts)
    for i in range(0, len(clean_texts), 4):
        text = clean_texts[i]
        word = rng.choice(list(re.finditer("(?<= )[a-z]{5,}(?= )", text)))
        pos = rng.randrange(word.start() + 1, word.end() - 2)
        char, next_char = text[pos : pos + 2]
        noisy_texts[i] = (
            text[:pos]
            + rng.choice([next_char + char, next_char, char + char + next_char])
            + text[pos + 2 :]
        )
    results = list(
        zip(
            run_copy_edit(spark, noisy_texts, n_others=0),
            noisy_texts,
            clean_texts,
            strict=True,
        )
    )
    typo_cases = [(row, clean) for row, noisy, clean in results if noisy != clean]
    assert sum(row.edited == clean for row, clean in typo_cases) >= 0.7 * len(
        typo_cases
    )
    assert sum(
        row.edited == clean or row.suggestions != "" for row, clean in typo_cases
    ) >= 0.95 * len(typo_cases)
    assert sum(
        row.edited not in (noisy, clean) for row, noisy, clean in results
    ) <= 0.005 * len(typo_cases)


def test_corrects_spelling_grammar_and_punctuation(spark):
    cases = {
        "* Experiance prefered, EXPERIANCE (seperate)": "* Experience preferred, EXPERIENCE (separate)",
        "Keep the shcedule for trainning and shiping": "Keep the schedule for training and shipping",
        "We needs a cook who have experence": "We need a cook who has experience",
        "Work in the wraehouse kitchen": "Work in the warehouse kitchen",
        "Bake ,clean and  sweep the the floor .": "Bake, clean and sweep the floor.",
        "Be a expert with an degree; you dont drive": "Be an expert with a degree; you don't drive",
        "We is open more then 40 hours; a job for you is here": "We are open more than 40 hours; a job for you is here",
    }
    edited = run_copy_edit(spark, list(cases))
    assert [row.edited for row in edited] == list(cases.values())
    assert (
        edited[1].respelled == "shcedule>schedule,shiping>shipping,trainning>training"
    )


def test_preserves_numbers_urls_names_and_markdown(spark):
    texts = [
        "Pay $1,200.50 for 3+ years of C++ and .NET",
        "See https://elm.example/seperate?a,bc or write to recieve@elm.example",
        "Ask Ms Shcedule about the trainer and an SQL test, a one-off for a European unit",
        "# Duties \r\n  - Plan a or b\n\n---\n",
        "z" * 5000,
        "",
        None,
    ]
    assert [(row.edited, row.changed) for row in run_copy_edit(spark, texts)] == [
        (text, False) for text in texts
    ]
