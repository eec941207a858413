"""Language ID tests on synthetic languages and hosts: metadata resolves ambiguous text but never overrides clear text."""

import random

import numpy as np
import pytest

from strainlens.llm.language_id import (
    TrigramModel,
    fit_trigram_model,
    identify_languages,
    extract_page_features,
)
from strainlens.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_by_key

SYLLABLES = {"de": "sch ung ein keit ber ta", "fr": "eau oi que ment é ta"}
EVIDENCE_SCHEMA = "doc_id bigint, text string, declared string, host string"
LABELLED_SCHEMA = "text string, lang string"


def generate_text_in_language(language: str, seed: int, n_words: int = 40) -> str:
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text_in_language(language, seed), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    return fit_trigram_model(
        create_df(LABELLED_SCHEMA, [*rows, ("unlabelled", None), (None, "de")])
    )


def test_metadata_decides_language_only_for_ambiguous_text(model):
    host_langs = {
        "a.example.org": "de",
        "b.example.org": "fr",
        "x.shop.test": "fr",
        "y.news.test": "de",
        "z.land.at": "de",
    }
    background_rows = [
        (generate_text_in_language(lang, seed), lang, host)
        for host, lang in host_langs.items()
        for seed in range(30)
    ]
    cases = [
        ("ta", None, "a.example.org", "de"),
        ("ta", None, "B.example.org", "fr"),
        ("ta", None, "new.shop.test", "fr"),
        ("ta", None, "new.news.test", "de"),
        ("ta", None, "new.other.at", "de"),
        ("ta", None, "never.seen.fr", "fr"),
        ("ta", "fr", None, "fr"),
        ("ta", "de", "", "de"),
        (generate_text_in_language("fr", 99), "de", "a.example.org", "fr"),
        (generate_text_in_language("de", 99, 50_000), "fr", "b.example.org", "de"),
        ("xqzv wvvk jjxq zzpw " * 5, "de", "a.example.org", "und"),
        (None, None, "b.example.org", "fr"),
    ]
    rows = [(doc_id, *row[:3]) for doc_id, row in enumerate(cases + background_rows)]
    predictions = collect_by_key(
        identify_languages(
            add_conflicting_columns(create_df(EVIDENCE_SCHEMA, rows)), model
        ),
        "doc_id",
    )
    assert [predictions[i]["language"] for i in range(len(cases))] == [
        case[3] for case in cases
    ]
    assert [predictions[i]["accepted"] for i in range(len(cases))] == [True] * 10 + [
        False
    ] * 2
    assert len({predictions[i]["text_language"] for i in range(8)}) == 1


def test_posterior_matches_reference(spark):
    rng = random.Random(3)
    languages = np.array(["und", "de", "fr"])
    trigram_log_probs = np.array([-3, -1.5, -1])
    model = TrigramModel(
        languages.tolist(), trigram_log_probs[:, None] * (np.arange(1 << 16) > 0)
    )
    host_parts = {
        "a.shop.de": ("de", "shop.de"),
        "b.shop.de": ("de", "shop.de"),
        "x.co.uk": ("uk", "x.co.uk"),
        "www.y.co.uk": ("uk", "y.co.uk"),
        "intranet": (None, None),
        None: (None, None),
    }
    pages = [
        (n, "a" * (n % 7), rng.choice([None, "de", "it"]), rng.choice([*host_parts]))
        for n in range(60)
    ]
    group_keys = [(declared, *host_parts[host], host) for _, _, declared, host in pages]
    text_probs = np.exp([trigram_log_probs * len(text) / 3 for _, text, *_ in pages])
    text_probs /= text_probs.sum(1, keepdims=True)
    soft_counts = text_probs * [[bool(text)] for _, text, *_ in pages]
    global_prior = (soft_counts.sum(0) + 1) / (soft_counts.sum() + 3)

    def smooth(doc_id, level, prior=None):
        key = group_keys[doc_id][level]
        if prior is None:
            prior = (
                0.8 * (languages == key) + 0.2 * global_prior
                if key in languages
                else global_prior
            )
        peer_counts = soft_counts[
            [
                n
                for n, keys in enumerate(group_keys)
                if key and keys[level] == key and n != doc_id
            ]
        ]
        return (peer_counts.sum(0) + 5 * prior) / (peer_counts.sum() + 5)

    for doc_id, row in collect_by_key(
        identify_languages(create_df(EVIDENCE_SCHEMA, pages), model), "doc_id"
    ).items():
        joint = (
            text_probs[doc_id]
            * smooth(doc_id, 0)
            / global_prior
            * smooth(doc_id, 3, smooth(doc_id, 2, smooth(doc_id, 1)))
        )
        assert row["language"] == languages[joint.argmax()]
        assert row["confidence"] == pytest.approx(joint.max() / joint.sum())


def test_model_keeps_all_labels_and_ties_resolve_to_first_language(spark):
    model = fit_trigram_model(
        create_df(
            LABELLED_SCHEMA, [(generate_text(i, 5), f"l{i:03d}") for i in range(260)]
        )
    )
    assert len(model.languages) == len(model.log_probabilities) == 261
    tied_model = TrigramModel(
        ["und", "zz", "aa"], model.log_probabilities[[0, 260, 260]]
    )
    assert (
        identify_languages(
            documents([generate_text(259, 5)]), tied_model, "NULL", "NULL"
        )
        .first()
        .language
        == "zz"
    )


def test_rejects_mixed_language_text_but_accepts_short_quotation(model):
    texts = [
        f"{generate_text_in_language('de', 1, 200)} {generate_text_in_language('fr', 2, n_words)}"
        for n_words in (0, 30, 170)
    ]
    predictions = (
        identify_languages(documents(texts), model, "NULL", "NULL")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.purity for row in predictions] == pytest.approx(
        [1, 0.87, 0.54], abs=0.05
    )
    assert [row.accepted for row in predictions] == [True, True, False]


def test_declared_language_shared_by_all_pages_is_uninformative(model):
    rows = [
        (seed, generate_text_in_language("fr" if seed % 10 else "de", seed), "de", None)
        for seed in range(200)
    ]
    predictions = collect_by_key(
        identify_languages(
            create_df(EVIDENCE_SCHEMA, [*rows, (-1, "ta", "de", None)]), model
        ),
        "doc_id",
    )
    assert predictions[-1]["language"] == "fr"


def test_extract_page_features_parses_html_and_url(spark):
    pages = [
        (
            1,
            "https://user@Sub.Example.de.:8080/fr?x=y.z",
            "<HTML data-lang=it LANG='pt-BR'><style>a{}</style>hi&lt;ho",
        ),
        (
            2,
            "example.org/a@b",
            '<meta http-equiv="Content-Language" content="fr"><!--<p>no--> a < b <script>x="</p>"',
        ),
        (3, None, None),
    ]
    features = extract_page_features(
        create_df("page_id bigint, url string, html string", pages)
    ).collect()
    assert [
        (row.text and row.text.split(), row.declared, row.host) for row in features
    ] == [
        (["hi", "ho"], "pt", "Sub.Example.de"),
        (["a", "<", "b"], "fr", "example.org"),
        (None, None, None),
    ]


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = read_corpus_table(spark, str(data_dir / "sf0.01"), "documents")
    model = fit_trigram_model(docs.filter("doc_id % 2 = 0"), per_language=50)
    predictions = identify_languages(
        docs.filter("doc_id % 2 = 1"), model, "NULL", "source"
    ).join(docs, "doc_id")
    assert predictions.selectExpr("avg(int(language = lang))").first()[0] > 0.96


def test_handles_edge_case_rows_null_ids_and_empty_model(spark, model, cluster_plans):
    docs = documents(EDGE_CASE_TEXTS)
    assert identify_languages(
        docs.union(docs), model, "NULL", "NULL"
    ).count() == 2 * len(EDGE_CASE_TEXTS)
    assert identify_languages(
        create_df(EVIDENCE_SCHEMA, [(None, "ta", None, None)]), model
    ).isEmpty()
    predictions = identify_languages(
        docs, fit_trigram_model(create_df(LABELLED_SCHEMA, [])), "NULL", "NULL"
    )
    assert predictions.select("language", "accepted").distinct().collect() == [
        ("und", False)
    ]
