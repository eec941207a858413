"""Synthetic edge-case rows for every input table: ties, nulls, duplicates, unusual strings and boundary values."""

import json
import random

from tests.support import (
    at,
    random_dna,
    other_strand,
    make_read_pair_rows,
    substitute_bases,
)

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
NAMES = [
    "Aa bb",
    "aa bb",
    "Aa cc",
    "NA",
    'q"uo,te',
    "co: lon",
    "Ünï 菌",
    "🧫",
    chr(0xFB01),
    "",
    "back\\slash",
    "a;b",
]
DATABASES = ["human", "fungi", "myco", "16S"]

# Two separate trees, a lineage deeper than the standard ranks, a cycle, and a taxon with an unknown parent.
TAXA = [
    (900, 900, "R", "odd root"),
    (901, 900, "G", " Aa "),
    (902, 901, "G1", "Aa group"),
    (903, 902, "S", "Aa bb"),
    (904, 902, "S", "Aa cc"),
    (905, 903, "S1", "Aa bb dd"),
    (910, 910, "R", "other root"),
    (911, 910, "S", "Aa bb"),
    *(
        (1000 + depth, 999 + depth if depth else 901, "GS"[depth % 2], "deep")
        for depth in range(20)
    ),
    (920, 921, "S", "cycle"),
    (921, 922, "G", "cycle"),
    (922, 920, "F", "cycle"),
    (923, 920, "S1", "below a cycle"),
    (930, 12345, "S", "orphan"),
]


def _generate_report_fields(rng, db):
    ranks = (
        ["U", "R", "R", "S"]
        if db in ("human", "fungi")
        else ["U", "R", "G", "G1", "S", "S", "S", "S", "S1", "S2"]
    )
    if db == "human" and rng.random() < 0.8:
        yield 1000, 1000, "U", "unclassified"
    for _ in range(rng.choice([0, 1, 3, 6, 6, 12, 12])):
        direct_reads = rng.choice(
            [0, 0, 1, 5, 10, 10, 95, 2000] if db in ("myco", "16S") else [0, 0, 0, 1000]
        )
        name = (
            " " * rng.randrange(6)
            + rng.choice(["", "", NO_BREAK_SPACE])
            + rng.choice(NAMES)
        )
        yield direct_reads + rng.choice([0, 0, 25, 50]), direct_reads, rng.choice(
            ranks
        ), name + rng.choice(["", "", WIDE_SPACE])


def _generate_report_lines(rng):
    samples = [f"ODD{i % 3}_{i}" for i in range(60)] + [
        "solo",
        "_x",
        "ODD0_1_2",
        *["ODD_ctrl"] * 12,
    ]
    for sample_index, sample in enumerate(samples):
        for db in [*DATABASES, "Human"]:
            if rng.random() < 0.1:
                continue
            path = f"/odd/{rng.choice(NAMES)}/{sample_index}_{db}"
            day = rng.choice([0, 1, 27, 28, 29, 90])
            stride = rng.choice([1, 50, 300])
            for line_no, (clade_reads, direct_reads, rank, name) in enumerate(
                _generate_report_fields(rng, db), 1
            ):
                fields = [
                    "1.0",
                    clade_reads,
                    direct_reads,
                    3,
                    rng.choice([9, 10]),
                    rank,
                    rng.choice([903, 904, 5]),
                    name,
                ]
                if rng.random() < 0.1:
                    field_index = rng.randrange(8)
                    fields[field_index] = (
                        rng.choice([None, -1]) if field_index in (1, 2) else None
                    )
                written_at = at(day, seconds=rng.choice([-1, 0, 0, 0, 7200]))
                yield from [
                    (sample, db, path, stride * (line_no - 2), *fields, written_at)
                ] * rng.choice([1, 1, 1, 3])


def _generate_report_text(rng, db):
    lines = []
    for clade_reads, direct_reads, rank, name in _generate_report_fields(rng, db):
        fields = [
            rng.choice([" 1.50", "7", "5.", ".5", "1e3", ""]),
            str(clade_reads),
            f" {direct_reads}",
            "1",
            "2",
            rank,
            "9",
            name,
        ]
        if rng.random() < 0.15:
            fields[rng.randrange(7)] = rng.choice(
                ["", "-1", "+1", "٣", "1" * 16, "x\ty", f"{NO_BREAK_SPACE}007\r"]
            )
        lines.append(rng.choice(["", "", "", "\n", " \n"]) + "\t".join(fields))
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r\n", "\r"])


def _generate_inbox_files(rng):
    for i in range(40):
        start_day = rng.choice([0, 115, 118])
        for file_index, db in enumerate(
            [*rng.sample(DATABASES, rng.choice([3, 4, 4, 4])), rng.choice(DATABASES)]
        ):
            folder = f"/odd/human_{rng.randrange(9)}{file_index}"
            lane = rng.choice(["", "_L1", "_"])
            path = f"{folder}/IN{i % 3}_{i}{lane}_{db}.kreport"
            timestamp = at(
                start_day + rng.choice([0, 0, 0, 3, 7]),
                microseconds=rng.choice([0, 0, 1]),
            )
            yield path, timestamp, (
                None if rng.random() < 0.05 else _generate_report_text(rng, db)
            )
    for name in [
        "a.kreport",
        "a_human.kreport",
        "_b_human.kreport",
        "a__human.kreport",
        "a_b_Human.kreport",
        ".kreport",
    ]:
        yield f"/odd/{name}", at(), "text"
    yield "no_folder_myco.kreport", at(), _generate_report_text(rng, "myco")
    yield "/odd/IN0.include", at(), "IN0_3,IN0_\r\n6, IN0_9,,IN1_1,IN0_12"
    yield "/odd/IN0.exclude", at(), "IN0_12,IN0_1"
    yield "/odd/IN1.include", at(), ",\n"
    yield "/odd/IN2.exclude", at(), None
    keys = ["ODD0_3", " ODD1_4 ", "ODD2_5", "new", "#ODD0_6", ""]
    yaml_lines = [
        "Aa_bb:",
        " Aa_bb :",
        "aa_bb:",
        ":",
        "- A1",
        "  - A2:",
        "-",
        "-A3",
        f"-  {WIDE_SPACE}A4",
        "# Aa_cc:",
        "a: b",
    ]
    for i in range(6):
        entries = [
            rng.choice(keys)
            + rng.choice([": Aa_bb", ":", ": a: b ", " Aa_cc", ":'Aa_cc'"])
            for _ in range(6)
        ]
        yield f"/odd/{i}.labels.yaml", at(i % 2), "\r\n".join(entries)
        yield f"/odd/{i}.refs.yaml", at(), "\n".join(rng.choices(yaml_lines, k=25))


def _generate_quality_reports(rng):
    tsv_values = [
        "1",
        "1.0",
        "2",
        "2",
        "3",
        "3",
        "4",
        "4.000001",
        "0.1234567",
        "13",
        "900",
        "-",
        "",
        "1e3",
        " 2",
        "2.",
    ]
    json_values = [
        97.5,
        "97.5",
        100,
        -3,
        "x",
        None,
        True,
        [1],
        {"a": 1},
        2**63,
        "07",
        12.0,
    ]
    for i in range(500):
        kind = rng.choice(
            ["completeness", "assembly", "assembly", "assembly_r2", "other"]
        )
        if kind == "completeness":
            names = [
                "Complete percentage",
                "Complete BUSCOs",
                "Multi copy percentage",
                "complete percentage",
                "id",
            ]
            valid_json = json.dumps(
                {
                    "results": {
                        name: rng.choice(json_values) for name in rng.sample(names, 3)
                    }
                },
                indent=1,
            )
            content = rng.choice(
                [
                    *[valid_json] * 6,
                    valid_json[:-1],
                    f"{valid_json}x",
                    f"[{valid_json}]",
                    '{"results": []}',
                    "{}",
                ]
            )
        else:
            header = rng.choices(
                [
                    "N50",
                    "# contigs",
                    "Total length",
                    "GC (%)",
                    "Genome fraction (%)",
                    "n50",
                ],
                k=8,
            )
            lines = [
                header,
                [""],
                *(
                    rng.choices(tsv_values, k=rng.choice([5, 8, 9]))
                    for _ in range(rng.choice([0, 1, 1, 2]))
                ),
            ]
            content = rng.choice(["\n", "\r\n"]).join(map("\t".join, lines))
        sample_index = rng.randrange(70)
        row = (
            10**6 + i,
            f"ODD{sample_index % 3}_{sample_index}",
            kind,
            at(rng.randrange(3)),
            content,
        )
        yield from [
            row if rng.random() < 0.95 else (*row[:4], rng.choice([None, ""]))
        ] * rng.choice([1, 1, 2])


def _generate_sample_labels(rng):
    species = [
        *["Aa_bb"] * 8,
        "Aa_cc",
        "Aa_cc",
        "Twin",
        "Lost_one",
        " aa BB",
        f"AA_CC{WIDE_SPACE}",
        "Ää_bb",
        None,
    ]
    entries = [
        (f"ODD{n % 3}_{n}", "isolates", rng.choice(species))
        for n in rng.choices(range(70), k=120)
    ]
    entries += [
        (name, "accessions", rng.choice(species))
        for name in ["A.1", "A.1", "A.11", "A%", "*", "fna", "菌", ""]
    ]
    entries += [(f"SEQ_{i}", "isolates", "Aa_bb") for i in range(3)]
    return [(10**6 + i, *entry) for i, entry in enumerate(entries)]


def _generate_file_listing(rng):
    paths = set()
    for i in range(70):
        sample = f"ODD{i % 3}_{i}"
        folder = rng.choice([f"ODD{i % 3}/", f"ODD{i % 3}/", "", "x_1.fq.gz/"])
        lane, extension = rng.choice(["", "", "", ".v2", "_L1"]), rng.choice(
            [".fq.gz", ".fq.gz", ".fastq.gz", ".FQ.gz"]
        )
        paths |= {
            f"/lab/fq/{folder}{sample}{lane}{mate}{extension}"
            for mate in ("_1", "_2", "_R1")
            if rng.random() < 0.8
        }
        paths |= {
            f"/lab/fasta/{sample}{rng.choice(['', '_r2', '.old'])}.fasta",
            f"/lab/vcf/{sample}_ploidy.vcf",
        }
    paths |= {
        "/lab/fq/x1.fq.gz",
        "/lab/fq/a.b_1.fq.gz",
        "/lab/fq/_1.fq.gz",
        "/lab/fqx/a_b_1.fq.gz",
        "/lab/fasta/x.fasta",
    }
    paths |= {
        f"/ref/store/{name}"
        for name in [
            "xA.11.fna",
            "AX1.fna",
            ".A.1.fna",
            "old/A.1.fna",
            "*菌.fna",
            "T+1.fna",
        ]
    }
    index_dir_files = [
        "A.1.fna",
        "A.1.fna.64.bwt",
        "A.1.fa",
        ".b.fa",
        ".b.fasta.bwt",
        "xb.fa.bwt",
        "b.fa",
        "sub/c.fa",
        "T+1.txt",
    ]
    paths |= {f"/ref/indexed/{name}" for name in index_dir_files}
    timestamps = [at(), at(hours=1), at(hours=1, microseconds=1), at(100)]
    return [
        (path, rng.choice([0, 5, 5]), rng.choice(timestamps)) for path in sorted(paths)
    ]


def _generate_attr_updates(rng):
    def generate_attr():
        return {
            "name": rng.choice(["a", "A", " a", "é", None]),
            "value": rng.choice([None, "", "x", "y"]),
        }

    for i in range(80):
        attrs = rng.choice(
            [None, [], [None, generate_attr()], [generate_attr() for _ in range(4)]]
        )
        key = "silent" if not attrs else rng.choice(["k", "K", "k "])
        yield from [
            (10**6 + i, key, at(rng.choice([0, 118, 119])), attrs)
        ] * rng.choice([1, 2])


def _generate_genomes(rng):
    shared = random_dna(rng, 150)
    marker = random_dna(rng, 120)
    chromosome = (
        shared + marker + random_dna(rng, 300).lower() + "NNé" + random_dna(rng, 400)
    )
    rows = [
        ("odd 1", "myco", 903, "A.1", chromosome),
        ("odd:2", "myco", 905, "A.1", random_dna(rng, 300)),
    ]
    rows += [
        ("odd3", "myco", 904, None, other_strand(shared) + random_dna(rng, 200)),
        ("odd4", "myco", 911, None, marker[:50]),
    ]
    rows += [
        ("odd5", "16S", 903, None, marker),
        ("odd6", "16S", 911, None, random_dna(rng, 90)),
    ]
    rows += [
        ("odd7", "human", 1019, None, random_dna(rng, 200)),
        ("odd8", "fungi", 904, None, random_dna(rng, 200)),
    ]
    return [
        *rows,
        ("odd9", "fungi", 920, None, random_dna(rng, 90)),
        ("odd10", "extra", 903, "T+1", ""),
        ("odd11", "myco", 930, None, "ACGT"),
    ]


def _generate_read_pairs(rng, genomes):
    def generate_read():
        bases = rng.choice(genomes)[4]
        start = rng.randrange(len(bases) + 1)
        fragment = bases[start : start + rng.choice([30, 31, 32, 32, 60, 150])]
        return rng.choice(
            [
                fragment,
                fragment.lower(),
                other_strand(fragment),
                other_strand(fragment),
                None,
                "g" * 40,
            ]
        )

    for row in make_read_pair_rows(
        {
            name: [(generate_read(), generate_read()) for _ in range(70)]
            for name in ("SEQ_0", "SEQ_1", "a/b")
        },
        10**6,
    ):
        quals = "".join(rng.choices("!+5>?~", k=len(row[3] or "")))
        yield *row[:4], rng.choice(
            [*[quals] * 6, None, quals[1:], f" {quals[1:]}"]
        ), *row[5:]
    yield -5, "no reads", "none", None, None, "", ""


def _generate_alignments(rng, genomes):
    cigars = [
        *["30M"] * 8,
        "5S25M",
        "25M3S2H",
        "2H3S10M2I15M",
        "10=1X4M300D15M",
        "2I10M1D1I9M5N8M",
        "010M2P2I18M",
    ]
    invalid_cigars = [
        None,
        "",
        "*",
        "0M30M",
        "30S",
        "10M5S15M",
        "30m",
        "0000000030M",
        "29M",
        "30M\n",
        "999999999D" * 3 + "30M",
    ]
    chromosome = genomes[0][4].upper()
    for i in range(2500):
        sample_index = rng.randrange(6)
        pos = rng.choice(
            [
                rng.randrange(235, 275),
                rng.randrange(235, 275),
                rng.randrange(555, 570),
                944,
                945,
                0,
                None,
            ]
        )
        strain = substitute_bases(
            chromosome, *range(250 + sample_index // 2 * 2, 256 + sample_index // 2 * 2)
        )
        bases = (
            strain[pos - 1 : pos + 29].ljust(30, "n") if pos else random_dna(rng, 30)
        )
        quals = "".join(rng.choices("!&'*+/0FFFFFF~", k=30))
        flag = sum(
            bit for bit in (4, 256, 512, 1024, 2048) if rng.random() < 0.05
        ) + rng.choice([0, 3, 16, 19])
        yield (
            10**6 + i,
            f"SEQ_{sample_index}",
            f"r{rng.randrange(300)}",
            flag,
            rng.choice([*["odd 1"] * 20, "odd:2", "odd10", "unknown", None]),
            pos,
            rng.choice([19, 20, 60, 60]),
            rng.choice(cigars if rng.random() < 0.9 else invalid_cigars),
            None,
            None,
            rng.choice([None, 0, -200, 200, 201, 300, 2**31 - 1]),
            rng.choice([*[bases] * 20, bases.lower(), None]),
            rng.choice(
                [*[quals] * 20, "F" * 30, "F" * 30, None, quals[1:], f"é{quals[1:]}"]
            ),
        )


def _generate_contigs(rng, genomes):
    chromosome = genomes[0][4]
    sequences = [
        chromosome,
        other_strand(chromosome[:500]),
        chromosome[:499],
        "N" * 500,
        random_dna(rng, 500),
        random_dna(rng, 9000),
        "",
        None,
    ]
    for i in range(30):
        yield 10**6 + i, f"SEQ_{rng.choice([0, 1, 7])}", rng.choice("ab"), rng.choice(
            sequences
        )
    yield 2 * 10**6, "SEQ_2", "only unknown letters", "n" * 600


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Return edge-case rows by table name. Their keys do not overlap with those in the laboratory's data."""
    rng = random.Random(seed)
    genomes = _generate_genomes(rng)
    references = [
        ("Aa_bb", 100, "A.1"),
        ("Twin", 100, "A.1"),
        ("Aa_cc", 101, "T+1"),
        ("Lost_one", 102, "nowhere"),
    ]
    tables = {
        "report_lines": _generate_report_lines(rng),
        "inbox_files": _generate_inbox_files(rng),
        "quality_reports": _generate_quality_reports(rng),
        "sample_labels": _generate_sample_labels(rng),
        "file_listing": _generate_file_listing(rng),
        "attr_updates": _generate_attr_updates(rng),
        "read_pairs": _generate_read_pairs(rng, genomes),
        "alignments": _generate_alignments(rng, genomes),
        "contigs": _generate_contigs(rng, genomes),
        "taxa": TAXA,
        "species_refs": [
            (*entry, None, "G.1")
            for entry in [*references, ("In_folder", 103, "indexed/")]
        ],
        "genomes": genomes,
    }
    return {name: list(rows) for name, rows in tables.items()}
