"""Generate small portal tables that satisfy the data contracts but are full of edge cases.

All data is synthetic, including the malformed CSV and JSON. Values are drawn from small pools, so
keys are duplicated, over a third of the rows are skewed to one value, and most joins have matches.
"""

import json
import random
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = ["", " ", "a", "A", " a ", "a\t", "É", "é", "ｚ", "😀"]
TEXTS += ["a|b|", "|", "$1\\{}", "None", "10", "9"]
CSV_SPECIAL_TEXTS = [
    'say "hi", twice',
    "two\r\nlines",
    "cr\ronly",
    "lf\nonly",
    "#x",
    '"',
    "ends in \\",
]
DELIMITED_LISTS = ["P1", "P1;P2", " P1 ;;P1; ", ";", "", "p1;\tP2"]
MEASUREMENTS = ["1", " 16 ", ".5", "5.", "+08", "1e1", "-2"]
MEASUREMENTS += ["1e999", "NaN", "8/4", "4\n", "2d", "٣", ""]
SAMPLES = [f"S{i}" for i in range(40)] + ["s1", " S1", ""]
GENE_IDS = [f"G{i}" for i in range(60)] + ["g1", ""]
ACCESSIONS = ["GNM_00001", "GNM_00002", "GNM_0", "GNMx0000", "GN%", "😀1", ""]
SPECIES = ["Harvodon regnalis", " Harvodon regnalis", *TEXTS[:4]]
CLADES = ["Faunalia", "Floralia", "faunalia", ""]
REGIONS = ["chr1", "chr2", "Chr1", " chr1", "a-b.c"]
POSITIONS = [0, 1, 2, 100, 2**14, 2**17, 2**20, 2**26, 2 * 10**8, 2**29, 2**32, 2**40]
NUMBERS = [
    0.0,
    -0.0,
    1.0,
    1.5,
    3.0,
    20.0,
    -5.0,
    float("nan"),
    float("inf"),
    float("-inf"),
]

VALUE_POOLS = {
    "biosample_id": SAMPLES,
    "assembly_id": [
        *(f"ERZ{n}234567" for n in range(300)),
        "ASM_123456789.1",
        "erz1",
        "E😀",
        "",
    ],
    "sra_accession": [*(f"RUN{n}" for n in range(3000)), "ASM_123456789.1", ""],
    "species": SPECIES,
    "genus": ["Velmobacter", "Tessuvococcus", "velmobacter", ""],
    # Countries label the country codes, where the string "None" would collide with a missing label.
    "country": [text.replace("None", "none") for text in TEXTS] + CSV_SPECIAL_TEXTS,
    "collection_year": [2020, 2010, 2018, 2024, 2025, 999, -1, 2**31 - 1],
    "resistance_phenotype": [
        "resistant",
        "susceptible",
        "Resistant",
        "intermediate",
        "",
    ],
    "antibiotic_ontology": ["D1", "D2", "D3", "d1", ""],
    "measurement": MEASUREMENTS,
    "publications": DELIMITED_LISTS,
    "taxon_id": [*range(1, 90), 2**40, -7],
    "region": REGIONS,
    "strand": ["+", "-", ".", ""],
    "_bin": [585, 0, 4681],
    "genome_accession": ACCESSIONS,
    "biotype": ["protein_coding", "lncRNA", "LNCRNA", ""],
    "transcript_count": [1, 0, 2, 3, 9, 10, 20, 21, -5],
    "amr_element_symbol": [f"sym{i}" for i in range(90)],
}

LINK_COLUMNS = ("assembly_id", "sra_accession")
START = datetime(2024, 12, 31, 22, tzinfo=UTC)
HEADER = "id,class,start,stop,measurement,unit,note"
HEADERS = [HEADER, HEADER, '"id"' + HEADER[2:], HEADER.upper(), HEADER + ",", ""]


class _TableGenerator:
    def __init__(self, template_dir: Path, size: int, seed: int):
        self.like = template_dir
        self.size = size
        self.random = random.Random(seed)

    def pick(self, pool, nulls=0.1):
        draw = self.random.random()
        if draw < nulls:
            return None
        return pool[0] if draw > 0.65 else self.random.choice(pool)

    def some(self, pool):
        if self.random.random() < 0.05:
            return None
        return [
            self.pick(pool) for _ in range(self.random.choice([0, 1, 1, 1, 2, 3, 12]))
        ]

    def interval(self):
        start = self.random.choice(POSITIONS) + self.random.randint(0, 2)
        if self.random.random() < 0.3:
            return start, self.random.choice(POSITIONS) + self.random.randint(0, 2)
        return start, max(0, start + self.random.randint(-2, 3))

    def source(self, table, key_column, key_pool):
        rows = []
        columns = pq.read_schema(self.like / f"{table}.parquet").names
        for _ in range(self.size):
            row = {
                column: self.pick(VALUE_POOLS.get(column, TEXTS)) for column in columns
            }
            start, end = (
                self.pick([bound - self.random.choice([0, 0, 3])])
                for bound in self.interval()
            )
            row |= {
                "region_start": start,
                "region_end": end,
                key_column: self.pick(key_pool, nulls=0),
            }
            row |= {"taxonomy_ancestor": self.some(CLADES)}
            if table == "phenotypes":
                row |= {
                    column: self.pick(VALUE_POOLS[column], nulls=0.9)
                    for column in LINK_COLUMNS
                }
            rows += [row] * self.random.choice([1, 1, 1, 3])
        return rows

    def phenotypes(self):
        return self.source("phenotypes", "test_id", range(-3, 200))

    def genotypes(self):
        return self.source("genotypes", "id", [f"L{i}" for i in range(900)])

    def genes(self):
        return self.source("genes", "id", GENE_IDS)

    def phenotype_changes(self):
        changes = []
        for change_id, row in enumerate(self.phenotypes()[: self.size]):
            changed_at = START + timedelta(hours=self.random.randint(0, 4))
            is_delete = self.random.random() < 0.3
            change = {
                "change_id": change_id,
                "changed_at": changed_at,
                "is_delete": is_delete,
            }
            changes += [row | change] * self.random.choice([1, 1, 2])
        return changes

    def value_lists(self):
        names = ["sample_panel", "gene_watchlist", "other"]
        entries = ["S2", " S3 ", "s4", "S5\t", "G1", "g2", "G1 ", "", "  ", "unknown"]
        return [
            {"list_name": self.pick(names, 0), "entry": self.pick(entries, 0)}
            for _ in range(self.size)
        ]

    def location(self):
        start, end = self.interval()
        suffix = self.random.choice(
            ["", "", "", ":+", ":-", "-", ":", ":1", " more", "9" * 20]
        )
        return f"{self.pick([*REGIONS, '', 'x:y'], 0)}:{start:03d}-{end}{suffix}"

    def filter_requests(self):
        pools = {
            "genes": {
                "location": [self.location() for _ in range(self.size)],
                "id": GENE_IDS,
                "species_search": SPECIES,
                "accession_search": [
                    "GNM_",
                    "",
                    "G",
                    "GN%",
                    "GNM_0000",
                    "GNM_000011",
                    "😀",
                ],
                "taxonomy_ancestor": CLADES,
                "biotype": VALUE_POOLS["biotype"],
                "transcript_count": TEXTS,
                "colour": TEXTS,
            },
            "phenotypes": {
                "antibiotic_name": TEXTS,
                "geographical_subregion": TEXTS,
                "isolation_source_category": TEXTS,
                "collection_year": ["2020", "2010", "02020", "-1"],
                **{
                    name: VALUE_POOLS[name]
                    for name in ("species", "genus", "country", "biotype")
                },
            },
            "genotypes": {
                "antibiotic_name": TEXTS,
                "species": SPECIES,
                "element": TEXTS,
            },
            "element_map": {"span": ["chr1:1-2", "chr1"], "element": TEXTS},
            "nowhere": {"id": TEXTS},
        }
        return self.requests(pools, ["id", "species", "_bin", "Species", "host"])

    def view_requests(self):
        pick_list_filters = (
            "country_code",
            "geographical_subregion",
            "antibiotic_name",
            "country",
        )
        pools = {
            "surveillance": dict.fromkeys(
                ["measurement", "years", *pick_list_filters], TEXTS
            ),
            "element_map": {
                "span": [self.location() for _ in range(self.size)],
                "element": VALUE_POOLS["amr_element_symbol"],
                **dict.fromkeys(["element_type", "symbol_search", "length"], TEXTS),
            },
            "gene_review": {
                "length": TEXTS,
                "size_class": ["short", "medium", "long", "Long"],
                "transcripts": ["1", "01", "10", "-5", "2"],
                "gen_review_flag": ["negative start"],
            },
        }
        sort_columns = (
            "strand gen_length id region_start evidence Region gen_size_class".split()
        )
        return self.requests(pools, sort_columns)

    def requests(self, pools, sort_columns):
        rows = []
        for request_id in range(2 * self.size):
            view_id = self.pick(list(pools), 0.02)
            requested_at = START + timedelta(
                minutes=self.random.choice([0, 59, 60, 600])
            )
            for _ in range(self.random.choice([1, 1, 2, 2, 3, 5])):
                filters = pools.get(view_id, next(iter(pools.values())))
                filter_id = self.pick(list(filters), 0.03)
                delay = timedelta(
                    hours=6, microseconds=self.random.choice([-9, 0, 0, 1])
                )
                row = {
                    "request_id": request_id,
                    "requested_at": requested_at,
                    "received_at": requested_at + delay,
                    "view_id": view_id,
                    "filter_id": filter_id,
                    "terms": self.some(filters.get(filter_id, TEXTS)),
                    "low": self.pick(NUMBERS, 0.3),
                    "high": self.pick(NUMBERS[::-1][1:], 0.3),
                    "sort_column": self.pick(sort_columns),
                }
                rows += [row] * self.random.choice([1, 1, 2])
        return rows

    def csv_content(self):
        def generate_field():
            text = self.random.choice([*TEXTS, *CSV_SPECIAL_TEXTS, "007", "NULL"])
            if any(char in text for char in ',"\r\n') or self.random.random() < 0.2:
                return '"' + text.replace('"', '""') + '"'
            return text

        header = self.pick(HEADERS, 0)
        row_count = self.random.randint(0, 8)
        field_counts = [
            self.random.choice([7, 7, 7, 7, 0, 1, 6, 8]) for _ in range(row_count)
        ]
        lines = [""] * self.random.randint(0, 1) + [header]
        lines += [
            ",".join(generate_field() for _ in range(count)) for count in field_counts
        ]
        text = "".join(line + self.random.choice(["\n", "\r\n"]) for line in lines)
        return text.rstrip("\r\n") if self.random.random() < 0.3 else text

    def csv_files(self):
        contents = [self.csv_content() for _ in range(50)]
        contents += ["", f'{HEADER}\n,,,,,,"{"a," * 50_000}"']
        return [
            {
                "file_id": i - 2,
                "file_name": "same.csv",
                "content": self.pick(contents, 0),
            }
            for i in range(self.size // 2)
        ]

    def damage(self, value):
        """Randomly corrupt JSON: drop or add keys, drop or duplicate items, uppercase strings."""
        if isinstance(value, dict):
            mutated = {
                k: self.damage(v)
                for k, v in value.items()
                if self.random.random() > 0.03
            }
            return mutated | (
                {"min": 1} if "type" in mutated and self.random.random() < 0.05 else {}
            )
        if isinstance(value, list):
            repeat_counts = [
                self.random.choices([0, 1, 2, 3], [1, 24, 1, 1])[0] for _ in value
            ]
            return [
                self.damage(item)
                for item, n in zip(value, repeat_counts)
                for _ in range(n)
            ]
        return (
            value.upper()
            if isinstance(value, str) and self.random.random() < 0.03
            else value
        )

    def config_drafts(self):
        drafts = pq.read_table(self.like / "config_drafts.parquet").to_pylist()

        def corrupt_json(original):
            try:
                mutated = json.dumps(self.damage(json.loads(original)))
            except (TypeError, ValueError):
                return original
            invalid = [
                "{}",
                "[]",
                "",
                "3",
                f"{mutated} x",
                f"{mutated},{mutated}",
                "{'views': []}",
            ]
            return (
                self.random.choice(invalid)
                if self.random.random() < 0.1
                else f"\n{mutated} "
            )

        return [
            {
                "draft_id": draft_id,
                **{
                    key: corrupt_json(draft[key])
                    for key in ("config_text", "data_text")
                },
            }
            for draft_id, draft in enumerate(
                self.random.choices(drafts, k=self.size // 2)
            )
        ]

    def taxa(self):
        parents = {1: None, 2: 2, 3: 999, 4: 5, 5: 6, 6: 4, 2**40: 5, -7: 3, 7: 8, 8: 7}
        parents |= {taxon_id: taxon_id - 1 for taxon_id in range(10, 80)} | {
            9: 1,
            80: 2,
            81: 2**40,
        }
        taxa = [
            {
                "taxon_id": taxon_id,
                "parent_id": parent_id,
                "taxon_name": self.pick(TEXTS),
            }
            for taxon_id, parent_id in parents.items()
        ]
        return taxa if self.size else []


SYNTHETIC_TABLES = (
    "phenotypes",
    "genotypes",
    "genes",
    "phenotype_changes",
    "value_lists",
    "filter_requests",
    "csv_files",
    "config_drafts",
    "taxa",
    "view_requests",
)


def write(template_dir: Path, output_dir: Path, size: int = 300, seed: int = 1) -> str:
    """Write synthetic tables to ``output_dir`` using the schemas and config in ``template_dir``."""
    generator = _TableGenerator(template_dir, size, seed)
    for name in SYNTHETIC_TABLES:
        rows = getattr(generator, name)()
        generator.random.shuffle(rows)
        table = pa.Table.from_pylist(
            rows, pq.read_schema(template_dir / f"{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    for name in ("dataset_defs", "filter_defs", "view_defs"):
        shutil.copyfile(
            template_dir / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
    return str(output_dir)
