"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Each text is reduced to sparse *seeds*: minimizers, the word n-grams with the smallest hash in
   their window. Texts that share a span select the same seeds within it.
2. Every seed is joined to its first occurrence in the corpus. A passage in a million documents
   therefore produces a million matches rather than a quadratic number of pairs.
3. The matches between a document and one source are chained, and each chain is aligned with an
   excerpt of that source; see ``chaining``.
4. This removes most duplicates cheaply, but edits may break every sparse seed, and the first source
   may contain only a fragment of a passage. The remaining text is therefore searched with seeds
   short and dense enough that every passage contains one; see ``dense_seeds``. These *probes* are
   joined to more of the earlier documents containing them (*holders*) in each round, until their
   words are removed or no sources remain. Each round retains only the seeds that may still be
   probed, along with their surrounding text.
5. Beyond a seed's first few sources, pairs are not enumerated. The surrounding texts are grouped
   into tiles of bounded size, where an index selects the candidate sources; see ``screening``.
   The seeds of one line or passage form a *family* and share their tiles.

Excerpts overlap, so their total size can be many times that of the corpus. Their size, including
any seeds sent to tiles with them, is computed before they are fetched. They are then shuffled in
batches (*waves*) of at most roughly the corpus size, each released before the next.
"""

import itertools
import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.llm import arrays, chaining, spans, tasks, words
from offermill.llm.dense_seeds import (
    PASSAGES_TYPE,
    SEEDS_TYPE,
    DenseSeedFinder,
    structs_to_tuples,
    bundle_documents,
)
from offermill.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    NON_SPACE,
    SPACE,
    wrap_with_doc_key,
    unwrap_with_new_text,
    text_or_empty,
    join_results,
)
from offermill.llm.hot_keys import aggregate_by_key
from offermill.llm.screening import ExcerptIndex
from offermill.llm.staging import ScratchDir, keep

_SOURCE_KEY_COLUMNS = ["source_key", "source_hash"]
_SEED_SCHEMA = "doc_key long, text_hash long, seed long, at int"
_CHAIN_SCHEMA = (
    "doc_key long, text_hash long, source_key long, source_hash long,"
    " excerpt_start int, excerpt_words int, chain array<array<int>>"
)
_ALIGNMENT_SCHEMA = (
    f"doc_key long, text_hash long, n_words long, passages {PASSAGES_TYPE}"
)
_SEARCH_RESULT_SCHEMA = f"{_ALIGNMENT_SCHEMA}, probes {SEEDS_TYPE}, codes binary, earlier binary, pending array<long>"
_PAIR_SCHEMA = "doc_key long, text_hash long, source_key long, source_hash long, start int, end int"
_TILE_KEY_COLUMNS = ["family", "block", "lane"]
_FIRST_HOLDERS, _HOLDER_GROWTH = 16, 32
_MAX_ALIGNMENT_CELLS = 2**19
_TILE_WORDS = 2**20
_FAMILY_WORDS = 2**10
_LEAST_WAVE_WORDS = 2**24
# Storage overhead of a tile row's keys and of each of its seeds, in four-byte words.
_ROW_WORDS, _SEED_WORDS = 12, 4


@dataclass(frozen=True)
class _WorkloadConfig:
    """The number of tasks per step and the maximum number of excerpt words shuffled per batch."""

    n_tasks: int
    wave_words: int

    def waves(self, df: DataFrame, n_words: str, keys: list[str]) -> list[Column]:
        """Return one filter per batch, hashing on ``keys`` and sizing by the ``n_words`` column."""
        n_batches = math.ceil(
            (df.agg(F.sum(n_words)).first()[0] or 0) / self.wave_words
        )
        if n_batches <= 1:
            return [F.lit(True)]
        return [
            F.pmod(F.xxhash64(*keys), F.lit(n_batches)) == batch_id
            for batch_id in range(n_batches)
        ]


@dataclass(frozen=True)
class PassageDedup:
    """Removes passages of at least ``min_words`` that also occur in a document with a smaller id.

    One in every ``edit_cost`` words may be substituted, inserted or deleted. Words are compared by
    short hashes, with A-Z lowercased. The first document containing a passage keeps it; null ids
    sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text count as one document and share its result. Repetition within a single text is preserved.
    Null and empty texts are unchanged, and long texts are searched in full. Empty input returns
    no rows.

    A passage is an optimal local alignment, so ends that exceed the edit rate are excluded.
    """

    min_words: int = 50
    seed_words: int = 7
    seed_reach: int = 20
    edit_cost: int = 5
    patience: int = 6

    def __post_init__(self):
        if self.seed_words + self.seed_reach - 1 > self.min_words:
            raise ValueError(
                "a passage of min_words must be long enough to hold a seed"
            )
        if self.edit_cost < 2:
            raise ValueError("edit_cost must leave some words unedited")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, removed (word spans), source_ids and the remaining text for each row.

        Other columns are dropped.
        """
        return self._with_cuts(docs).select(
            F.col("row.doc_id").cast("long").alias("doc_id"),
            spans.spans_or_empty(F.col("removed")).alias("removed"),
            F.coalesce("source_ids", F.array()).alias("source_ids"),
            F.coalesce("rest", "row.text").alias("text"),
        )

    def cut_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from each row and update ``n_chars``.

        Rows that lose all their words are dropped. Other columns are unchanged.
        """
        is_fully_removed = F.col("removed").isNotNull() & (
            F.col("n_words") == spans.total_span_length("removed")
        )
        return unwrap_with_new_text(
            self._with_cuts(docs).filter(~is_fully_removed), F.col("rest")
        )

    def _with_cuts(self, docs: DataFrame) -> DataFrame:
        keyed_docs = wrap_with_doc_key(docs)
        text = text_or_empty("row.text")
        with ScratchDir(docs.sparkSession, "passage-dedup") as scratch:
            aligned, lookups, workload = self._first_pass(keyed_docs, scratch)
            duplicates = aligned
            for round_result in self._search_rest(lookups, workload, scratch):
                duplicates = duplicates.union(round_result.select(aligned.columns))
            removals = duplicates.select(
                *DOC_KEY_COLUMNS, "n_words", F.inline("passages")
            ).groupBy(*DOC_KEY_COLUMNS, "n_words")
            source_ids = F.array_remove(
                F.sort_array(F.collect_set("source")), NULL_ID_SENTINEL
            )
            removed = spans.merge_spans(F.collect_set(F.struct("start", "end")))
            removals = keep(
                removals.agg(removed.alias("removed"), source_ids.alias("source_ids")),
                "passages",
            )
        remaining_text = F.when(
            F.col("removed").isNotNull(), _remove_word_spans(text, F.col("removed"))
        )
        return join_results(keyed_docs, removals).withColumn("rest", remaining_text)

    @property
    def _dense(self) -> DenseSeedFinder:
        return DenseSeedFinder(min(self.edit_cost - 1, self.min_words), self.min_words)

    def _first_pass(
        self, keyed_docs: DataFrame, scratch: ScratchDir
    ) -> tuple[DataFrame, DataFrame, _WorkloadConfig]:
        """Return the passages found by sparse seeds, the dense seed lookups and the workload config.

        The word codes and their bundles are each as large as the corpus, so both are deleted early.
        """
        spark = keyed_docs.sparkSession
        with ScratchDir(spark, "dense-seeds") as dense_scratch:
            with ScratchDir(spark, "word-codes") as codes_scratch:
                codes = tasks.map_column(
                    text_or_empty("row.text"), _encode_words, "binary"
                )
                coded = codes_scratch.table(
                    keyed_docs.select(
                        *DOC_KEY_COLUMNS, codes.alias("codes")
                    ).dropDuplicates(DOC_KEY_COLUMNS)
                )
                n_tasks = max(
                    len(coded.inputFiles()), 2 * spark.sparkContext.defaultParallelism
                )
                n_words = (coded.agg(F.sum(F.length("codes"))).first()[0] or 0) // 4
                workload = _WorkloadConfig(n_tasks, max(n_words, _LEAST_WAVE_WORDS))
                matches = _repartition_by_document(
                    self._first_matches(coded, codes_scratch), n_tasks
                )
                chains = codes_scratch.table(
                    tasks.map_rows(matches, self._chain, _CHAIN_SCHEMA)
                )
                aligned = self._aligned(chains, coded, workload, scratch)
                bundles = dense_scratch.table(
                    bundle_documents(coded, aligned.drop("n_words"))
                )
            return (
                aligned,
                scratch.table(self._dense.lookups(bundles, dense_scratch)),
                workload,
            )

    def _first_matches(self, coded: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Match sparse seeds to their first occurrences, returning four parallel arrays per document."""
        with ScratchDir(coded.sparkSession, "sparse-seeds") as seed_scratch:
            seeds = seed_scratch.table(
                tasks.map_batches(coded, self._seeds, _SEED_SCHEMA)
            )
            seed_counts = aggregate_by_key(seeds, "seed", times=F.count("*"))
            shared_seeds = seed_scratch.table(
                seeds.join(seed_counts.filter(F.col("times") > 1), "seed")
            )
            first_occurrences = aggregate_by_key(
                shared_seeds, "seed", first=F.min(F.struct(*DOC_KEY_COLUMNS, "at"))
            )
            source_columns = [
                F.col("first")[name].alias(alias)
                for name, alias in zip(DOC_KEY_COLUMNS, _SOURCE_KEY_COLUMNS)
            ]
            match = F.struct(
                *source_columns, "at", F.col("first.at").alias("source_at")
            )
            later_occurrences = shared_seeds.join(first_occurrences, "seed").filter(
                F.col("first") < F.struct(*DOC_KEY_COLUMNS, "at")
            )
            matches = later_occurrences.groupBy(*DOC_KEY_COLUMNS).agg(
                F.collect_list(match).alias("matches")
            )
            array_columns = [
                f"matches.{name}" for name in (*_SOURCE_KEY_COLUMNS, "at", "source_at")
            ]
            return scratch.table(matches.select(*DOC_KEY_COLUMNS, *array_columns))

    def _aligned(
        self,
        chains: DataFrame,
        coded: DataFrame,
        workload: _WorkloadConfig,
        scratch: ScratchDir,
    ) -> DataFrame:
        texts = _repartition_by_document(coded, workload.n_tasks)
        results = []
        for batch_filter in workload.waves(chains, "excerpt_words", DOC_KEY_COLUMNS):
            candidates = _leads(
                chains.filter(batch_filter), texts, workload.n_tasks, "chain"
            )
            joined = texts.filter(batch_filter).join(candidates, DOC_KEY_COLUMNS)
            results.append(
                scratch.table(tasks.map_rows(joined, self._align, _ALIGNMENT_SCHEMA))
            )
        return reduce(DataFrame.union, results)

    def _search_rest(
        self, lookups: DataFrame, workload: _WorkloadConfig, scratch: ScratchDir
    ):
        """Yield a table of passages per round, searching more sources until no probes remain.

        ``lookups`` must be a table in ``scratch``. Each pruned source table replaces the previous one.
        """
        sources = lookups.select(
            *DOC_KEY_COLUMNS, F.col("held_codes").alias("codes"), "held"
        )
        search_state = lookups
        stored_sources = lookups
        max_sources = _FIRST_HOLDERS
        while not (probing_docs := search_state.filter(F.size("probes") > 0)).isEmpty():
            if max_sources > _FIRST_HOLDERS:
                sources = scratch.table(_prune_sources(sources, probing_docs))
                scratch.discard(stored_sources)
                stored_sources = sources
            texts = _repartition_by_document(
                probing_docs.select(*DOC_KEY_COLUMNS, "codes", "earlier", "passages"),
                workload.n_tasks,
            )
            search = partial(self._search, max_sources)
            results = []
            with ScratchDir(lookups.sparkSession, "holders") as round_scratch:
                pairs = self._pairs(
                    probing_docs, sources, max_sources, workload, round_scratch
                )
                excerpts = round_scratch.table(_build_source_excerpts(pairs))
                for batch_filter in workload.waves(
                    excerpts, "excerpt_words", DOC_KEY_COLUMNS
                ):
                    candidates = _leads(
                        excerpts.filter(batch_filter), sources, workload.n_tasks
                    )
                    joined = texts.filter(batch_filter).join(
                        candidates, DOC_KEY_COLUMNS, "left"
                    )
                    results.append(
                        scratch.table(
                            tasks.map_rows(joined, search, _SEARCH_RESULT_SCHEMA)
                        )
                    )
            search_state = reduce(DataFrame.union, results)
            yield search_state
            max_sources *= _HOLDER_GROWTH

    def _pairs(
        self,
        probing_docs: DataFrame,
        sources: DataFrame,
        max_sources: int,
        workload: _WorkloadConfig,
        scratch: ScratchDir,
    ) -> DataFrame:
        """Pair documents with alignment candidates among each probe's first ``max_sources`` sources."""
        probes = probing_docs.select(*DOC_KEY_COLUMNS, F.inline("probes"))
        source_seeds = sources.select(*DOC_KEY_COLUMNS, F.inline("held"))
        rank = F.dense_rank().over(Window.partitionBy("seed").orderBy(*DOC_KEY_COLUMNS))
        holders = _filter_requested_seeds(source_seeds, probes).withColumn("rank", rank)
        holders = holders.filter(F.col("rank") <= max_sources).drop("rank")
        if max_sources == _FIRST_HOLDERS:
            return _join_probes_to_sources(probes, holders)
        members = scratch.table(_build_family_members(probes, holders, source_seeds))
        family_sizes = _compute_family_sizes(members)
        pairs = []
        tiles = _replicate_to_tiles(
            members.join(family_sizes, "family"), probing_docs, sources
        )
        for batch_filter in workload.waves(
            family_sizes, "tile_words", _TILE_KEY_COLUMNS
        ):
            batch_tiles = tiles.filter(batch_filter).repartition(
                workload.n_tasks, *_TILE_KEY_COLUMNS
            )
            pairs.append(
                scratch.table(
                    tasks.map_groups(
                        batch_tiles, _TILE_KEY_COLUMNS, self._screen, _PAIR_SCHEMA
                    )
                )
            )
        return reduce(DataFrame.union, pairs)

    def _seeds(self, batches):
        """Yield each text's distinct sparse seeds with their first positions."""
        window_words = self.seed_words + self.seed_reach - 1
        for batch in batches:
            for row_slice in tasks.iter_column_slices(
                batch["codes"], tasks.SLICE_SIZE // 4
            ):
                codes, offsets = arrays.from_binary(
                    batch["codes"][row_slice], np.uint32
                )
                hashes = words.ngram_hashes(codes, self.seed_words)
                lengths = np.diff(offsets)
                window_counts = np.where(
                    lengths >= self.min_words, lengths - window_words + 1, 0
                )
                positions = words.minimizers(hashes, self.seed_reach)
                positions, _ = arrays.count_sorted(
                    positions[arrays.concat_ranges(offsets[:-1], window_counts)]
                )
                positions = positions[np.argsort(hashes[positions], kind="stable")]
                row_indices = np.searchsorted(offsets, positions, "right") - 1
                first_indices = np.flatnonzero(
                    arrays.run_start_mask(hashes[positions])
                    | arrays.run_start_mask(row_indices)
                )
                first_indices = first_indices[np.argsort(positions[first_indices])]
                positions, row_indices = (
                    positions[first_indices],
                    row_indices[first_indices],
                )
                keys = [
                    batch[name][row_slice].take(row_indices) for name in DOC_KEY_COLUMNS
                ]
                yield [
                    *keys,
                    hashes[positions].view(np.int64),
                    positions - offsets[row_indices],
                ]

    def _chain(
        self, doc_key: int, text_hash: int, source_key, source_hash, at, source_at
    ):
        """Yield a document's seed chains, each with the source range its alignment may cover."""
        seeds_by_source = defaultdict(list)
        margin = 2 * self.min_words
        for source, seed in zip(zip(source_key, source_hash), zip(at, source_at)):
            seeds_by_source[source].append(seed)
        for source, seeds in seeds_by_source.items():
            for chain in chaining.chain_seeds(seeds, self.seed_words):
                start = max(chain[0].source_at - margin, 0)
                length = chain[-1].source_at + chain[-1].length + margin - start
                relative_chain = [
                    (text_pos, source_pos - start, size)
                    for text_pos, source_pos, size in chain
                ]
                yield doc_key, text_hash, *source, start, length, relative_chain

    def _align(self, doc_key: int, text_hash: int, codes: bytes, leads: list):
        text, passages = memoryview(codes).cast("I"), []
        for candidate in leads:
            source = memoryview(candidate["excerpt"]).cast("I")
            for alignment in chaining.align(
                text, source, candidate["chain"], self.edit_cost, self.patience
            ):
                if alignment.end - alignment.start >= self.min_words:
                    passages.append(
                        (alignment.start, alignment.end, candidate["source_key"])
                    )
        if passages:
            yield doc_key, text_hash, len(text), passages

    def _screen(self, tile: pa.RecordBatch) -> list:
        """Pair each probing text in a tile with earlier sources that may share a passage with it."""
        seed_finder, pairs, n_earlier = self._dense, [], 0
        tile = tile.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "holds")]
        )
        rows = tile.select(
            [*DOC_KEY_COLUMNS, "holds", "start", "excerpt", "passages"]
        ).to_pylist()
        seeds = np.stack(
            [field.to_numpy() for field in tile["seeds"].values.flatten()], 1
        )
        for row, bounds in zip(
            rows, itertools.pairwise(tile["seeds"].offsets.to_pylist())
        ):
            row["seeds"] = seeds[slice(*bounds)]
        source_rows = [row for row in rows if row["holds"]]
        excerpt_index = ExcerptIndex(
            [row["excerpt"] for row in source_rows], seed_finder, self.edit_cost
        )
        for row in rows:
            if row["holds"]:
                n_earlier += 1
                continue
            text = np.frombuffer(row["excerpt"], np.uint32)
            probe_seeds = set(row["seeds"][:, 0].tolist())
            positions = np.flatnonzero(
                np.isin(seed_finder.hashes(text), list(probe_seeds))
            )
            search_mask = np.zeros(len(text), bool)
            search_mask[positions[:, None] + np.arange(seed_finder.width)] = True
            for start, end, _ in structs_to_tuples(row["passages"]):
                search_mask[max(start - row["start"], 0) : end - row["start"]] = False
            for source_idx in excerpt_index.prospects(text, search_mask, n_earlier):
                keys = [
                    side[name]
                    for side in (row, source_rows[source_idx])
                    for name in DOC_KEY_COLUMNS
                ]
                source_seeds = source_rows[source_idx]["seeds"].tolist()
                pairs += [
                    [*keys, start, end]
                    for seed, start, end in source_seeds
                    if seed in probe_seeds
                ]
        return list(np.array(pairs, np.int64).reshape(-1, 6).T)

    def _search(
        self, max_sources: int, doc_key, text_hash, codes, earlier, passages, leads
    ):
        """Add passages from the candidate excerpts and select new probes if unchecked sources remain."""
        seed_finder = self._dense
        passages = structs_to_tuples(passages)
        probes = []
        text = np.frombuffer(codes, np.uint32)
        counts = np.frombuffer(earlier, np.uint8).copy()
        probe_positions = seed_finder.probes(counts, passages)
        if leads:
            passages += self._follow(text, passages, sorted(structs_to_tuples(leads)))
        # Once all its sources have been checked, a seed cannot be part of another passage.
        counts[probe_positions[counts[probe_positions] < max_sources.bit_length()]] = 0
        if counts[probe_positions].any():
            probes = seed_finder.excerpts(
                seed_finder.hashes(text), counts, seed_finder.probes(counts, passages)
            )
        state = None, None, None
        if probes:
            pending = np.unique(
                seed_finder.hashes(text)[seed_finder.pending(counts, passages)]
            )
            state = codes, counts.tobytes(), pending.tolist()
        yield doc_key, text_hash, len(text), passages, probes, *state

    def _follow(
        self, text: np.ndarray, passages: list[tuple], candidates: list[tuple]
    ) -> list[tuple]:
        """Return new passages, aligning each candidate only where it might remove more words."""
        seed_finder = self._dense
        is_removed = np.zeros(len(text), bool)
        new_passages = []
        for start, end, _ in passages:
            is_removed[start:end] = True
        excerpt_index = ExcerptIndex(
            [excerpt for _, excerpt in candidates], seed_finder, self.edit_cost
        )
        if not (
            regions_by_candidate := excerpt_index.prospects(
                text, ~is_removed, len(candidates)
            )
        ):
            return new_passages
        hashes = seed_finder.hashes(text)
        sort_order = np.argsort(hashes)
        distinct_hashes, hash_counts = arrays.count_sorted(hashes[sort_order])
        hash_offsets = arrays.lengths_to_offsets(hash_counts)
        for candidate_idx, regions in sorted(regions_by_candidate.items()):
            if all(is_removed[region].all() for region in regions):
                continue
            source_key, excerpt = candidates[candidate_idx]
            source = np.frombuffer(excerpt, np.uint32)
            source_hashes = seed_finder.hashes(source)
            shared_indices = distinct_hashes.searchsorted(source_hashes) % len(
                distinct_hashes
            )
            shared_indices, _ = arrays.count_sorted(
                np.sort(
                    shared_indices[distinct_hashes[shared_indices] == source_hashes]
                )
            )
            positions = np.sort(
                sort_order[
                    arrays.concat_ranges(
                        hash_offsets[shared_indices], hash_counts[shared_indices]
                    )
                ]
            )
            for text_run in seed_finder.stretches(positions):
                text_slice = slice(
                    int(text_run[0]), int(text_run[-1]) + seed_finder.width
                )
                if all(
                    is_removed[_intersect_slices(text_slice, region)].all()
                    for region in regions
                ):
                    continue
                source_positions = np.flatnonzero(
                    np.isin(source_hashes, hashes[text_run])
                )
                for source_run in seed_finder.stretches(
                    source_positions, in_source=True
                ):
                    source_segment = source[
                        source_run[0] : source_run[-1] + seed_finder.width
                    ]
                    is_small = (
                        len(text[text_slice]) * len(source_segment)
                        <= _MAX_ALIGNMENT_CELLS
                    )
                    find_passages = (
                        self._cut_by_table if is_small else self._cut_by_seeds
                    )
                    for start, end in find_passages(
                        text[text_slice], source_segment, is_removed[text_slice]
                    ):
                        new_passages.append(
                            (
                                text_slice.start + start,
                                text_slice.start + end,
                                source_key,
                            )
                        )
        return new_passages

    def _cut_by_table(
        self, text: np.ndarray, source: np.ndarray, is_removed: np.ndarray
    ):
        """Align all matches at once, so repeated words add no cost. Updates ``is_removed`` in place."""
        at, source_at = np.nonzero(
            self._dense.hashes(text)[:, None] == self._dense.hashes(source)
        )
        backward, forward = chaining.compute_alignment_extents(
            text, source, at, source_at, self.edit_cost
        )
        is_long_enough = backward + forward >= self.min_words
        ends = np.zeros(len(text), np.int64)
        np.maximum.at(
            ends, (at - backward)[is_long_enough], (at + forward)[is_long_enough]
        )
        for start in np.flatnonzero(ends).tolist():
            if not is_removed[start : (end := int(ends[start]))].all():
                is_removed[start:end] = True
                yield start, end

    def _cut_by_seeds(
        self, text: np.ndarray, source: np.ndarray, is_removed: np.ndarray
    ):
        """Align each remaining seed at its source positions. Updates ``is_removed`` in place."""
        seed_finder = self._dense
        source_positions = defaultdict(lambda: defaultdict(list))
        text_hashes = seed_finder.hashes(text).tolist()
        source_hashes = seed_finder.hashes(source).tolist()
        text = text.tolist()
        source = source.tolist()
        last_tried_at = None
        for source_at, (seed, prev_word) in enumerate(
            zip(source_hashes, [None, *source])
        ):
            source_positions[seed][prev_word].append(source_at)
        align_params = self.edit_cost, self.patience, self.min_words
        for at, seed in enumerate(text_hashes):
            if (
                seed not in source_positions
                or (seed_removed := is_removed[at : at + seed_finder.width]).all()
            ):
                continue
            # Skip matches that extend one just tried, since they would produce the same passage.
            tried_word = text[last_tried_at] if last_tried_at == at - 1 else -1
            untried = (
                positions
                for prev_word, positions in source_positions[seed].items()
                if prev_word != tried_word
            )
            for source_at in itertools.chain.from_iterable(untried):
                (alignment,) = chaining.align(
                    text, source, [(at, source_at, seed_finder.width)], *align_params
                )
                if alignment.end - alignment.start >= self.min_words:
                    is_removed[alignment.start : alignment.end] = True
                    yield alignment.start, alignment.end
                    if seed_removed.all():
                        break
            else:
                last_tried_at = at


def _repartition_by_document(df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition by document key. Spark might otherwise run small inputs on too few tasks."""
    return df.repartition(n_tasks, *DOC_KEY_COLUMNS)


def _filter_requested_seeds(
    source_seeds: DataFrame, requested_seeds: DataFrame
) -> DataFrame:
    """Keep the source seeds that a later document requests."""
    last_requests = aggregate_by_key(
        requested_seeds, "seed", last=F.max(F.struct(*DOC_KEY_COLUMNS))
    )
    return (
        source_seeds.join(last_requests, "seed")
        .filter(F.struct(*DOC_KEY_COLUMNS) < F.col("last"))
        .drop("last")
    )


def _prune_sources(sources: DataFrame, probing_docs: DataFrame) -> DataFrame:
    """Trim each source to the seeds that may still be probed and the text they span."""

    def rebase_offsets(seed: Column) -> Column:
        bounds = [
            (seed[bound] - F.col("first")).alias(bound) for bound in ("start", "end")
        ]
        return F.struct(seed["seed"].alias("seed"), *bounds)

    pending_seeds = probing_docs.select(
        *DOC_KEY_COLUMNS, F.explode("pending").alias("seed")
    )
    source_seeds = _filter_requested_seeds(
        sources.select(*DOC_KEY_COLUMNS, F.inline("held")), pending_seeds
    )
    source_seeds = source_seeds.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("seed", "start", "end")).alias("held"),
        F.min("start").alias("first"),
        (F.max("end") - F.min("start")).alias("n_words"),
    )
    codes = _slice_codes(F.col("first"), F.col("n_words")).alias("codes")
    pruned = sources.drop("held").join(source_seeds, DOC_KEY_COLUMNS)
    return pruned.select(
        *DOC_KEY_COLUMNS, codes, F.transform("held", rebase_offsets).alias("held")
    )


def _join_probes_to_sources(probes: DataFrame, holders: DataFrame) -> DataFrame:
    """Join each probe to every earlier source of its seed. Requires few sources per seed."""
    sources = holders.select(
        "seed", "start", "end", F.struct(*DOC_KEY_COLUMNS).alias("source")
    )
    pairs = probes.select(*DOC_KEY_COLUMNS, "seed").join(sources, "seed")
    source_columns = [
        F.col("source")[name].alias(alias)
        for name, alias in zip(DOC_KEY_COLUMNS, _SOURCE_KEY_COLUMNS)
    ]
    return pairs.filter(F.col("source") < F.struct(*DOC_KEY_COLUMNS)).select(
        *DOC_KEY_COLUMNS, *source_columns, "start", "end"
    )


def _build_family_members(
    probes: DataFrame, holders: DataFrame, source_seeds: DataFrame
) -> DataFrame:
    """Return the merged text spans around each family's seeds, with the ``seeds`` in each span.

    Seeds that first occur close together in one document usually have the same sources. Grouping
    them into a family fetches the surrounding text once instead of once per seed.
    """
    first_occurrences = aggregate_by_key(
        source_seeds, "seed", first=F.min(F.struct(*DOC_KEY_COLUMNS, "start"))
    )
    first = F.col("first")
    family = F.xxhash64(
        *[first[name] for name in DOC_KEY_COLUMNS],
        F.floor(first["start"] / _FAMILY_WORDS),
    )
    all_seeds = (
        _union_probes_and_sources(probes, holders)
        .join(first_occurrences, "seed")
        .withColumn("family", family)
    )
    seeds = F.collect_list(F.struct("seed", "start", "end")).alias("seeds")
    members = all_seeds.groupBy("family", *DOC_KEY_COLUMNS, "holds").agg(seeds)
    start, end = F.col("start"), F.col("end")
    seeds_in_span = F.filter(
        "seeds", lambda seed: (seed["start"] >= start) & (seed["end"] <= end)
    )
    return members.select("*", F.inline(spans.merge_spans(F.col("seeds")))).withColumn(
        "seeds", seeds_in_span
    )


def _compute_family_sizes(members: DataFrame) -> DataFrame:
    """Compute each family's block count, lane count and total tile size (null if a side is empty)."""
    is_source = F.col("holds")
    length = F.col("end") - F.col("start")
    source_words = F.sum(F.when(is_source, length))
    probe_words = F.sum(F.when(~is_source, length))
    n_blocks = F.ceil(source_words / _TILE_WORDS)
    n_lanes = F.ceil(probe_words / _TILE_WORDS)
    row_size = length + _ROW_WORDS + _SEED_WORDS * F.size("seeds")
    tile_words = (
        F.sum(F.when(is_source, row_size)) * n_lanes
        + F.sum(F.when(~is_source, row_size)) * n_blocks
    )
    return aggregate_by_key(
        members, "family", blocks=n_blocks, lanes=n_lanes, tile_words=tile_words
    )


def _replicate_to_tiles(
    members: DataFrame, probing_docs: DataFrame, sources: DataFrame
) -> DataFrame:
    """Replicate each family member's text to every tile it belongs to.

    A tile pairs one bucket of a family's sources (a block) with one bucket of its probing texts
    (a lane). Each bucket contains at most roughly ``_TILE_WORDS`` words.
    """

    def assign_buckets(count_column: str, use_single_bucket: Column) -> Column:
        hash_bucket = F.array(F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), count_column))
        return F.explode(
            F.when(use_single_bucket, hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    start = F.col("start")
    end = F.col("end")
    is_source = F.col("holds")
    overlapping_passages = F.filter(
        "passages", lambda passage: (passage["start"] < end) & (passage["end"] > start)
    )
    texts = _union_probes_and_sources(
        probing_docs.select(*DOC_KEY_COLUMNS, "codes", "passages"),
        sources.select(*DOC_KEY_COLUMNS, "codes"),
    )
    return (
        members.filter(F.col("tile_words").isNotNull())
        .join(texts, [*DOC_KEY_COLUMNS, "holds"])
        .withColumns(
            {
                "excerpt": _slice_codes(start, end - start),
                "passages": overlapping_passages,
            }
        )
        .withColumn("block", assign_buckets("blocks", is_source))
        .withColumn("lane", assign_buckets("lanes", ~is_source))
        .select(
            *_TILE_KEY_COLUMNS,
            *DOC_KEY_COLUMNS,
            "holds",
            "seeds",
            "start",
            "end",
            "excerpt",
            "passages",
        )
    )


def _union_probes_and_sources(probes: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumn("holds", F.lit(True))
    return probes.withColumn("holds", F.lit(False)).unionByName(
        sources, allowMissingColumns=True
    )


def _slice_codes(start: Column, n_words: Column) -> Column:
    return F.substring("codes", 4 * start + 1, 4 * n_words)


def _build_source_excerpts(pairs: DataFrame) -> DataFrame:
    """Return the source range to compare for each document-source pair."""
    start = F.min("start")
    length = F.max("end") - F.min("start")
    return pairs.groupBy(*DOC_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS).agg(
        start.alias("excerpt_start"), length.alias("excerpt_words")
    )


def _leads(
    excerpts: DataFrame, coded: DataFrame, n_tasks: int, *carried: str
) -> DataFrame:
    """Collect the word codes of each document's candidate source excerpts into ``leads``."""
    excerpt = _slice_codes(F.col("excerpt_start"), F.col("excerpt_words"))
    candidate = F.struct("source_key", *carried, excerpt.alias("excerpt")).alias("lead")
    sources = coded.select(*DOC_KEY_COLUMNS, "codes").toDF(
        *_SOURCE_KEY_COLUMNS, "codes"
    )
    candidates = _repartition_by_document(
        sources.join(excerpts, _SOURCE_KEY_COLUMNS).select(*DOC_KEY_COLUMNS, candidate),
        n_tasks,
    )
    return candidates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list("lead").alias("leads")
    )


def _intersect_slices(first: slice, other: slice) -> slice:
    return slice(max(first.start, other.start), min(first.stop, other.stop))


def _encode_words(texts: pa.Array) -> pa.Array:
    hashes, offsets = words.word_hashes(texts)
    return arrays.to_binary(hashes.astype(np.uint32), offsets)


def _remove_word_spans(text: Column, word_spans: Column) -> Column:
    """Remove the given word spans, including each word's trailing whitespace."""

    def join_remaining(tokens: Column) -> Column:
        def join_gap(gap: Column) -> Column:
            return F.array_join(
                F.slice(tokens, gap["start"] + 1, spans.span_length(gap)), ""
            )

        return F.array_join(
            F.transform(spans.between(word_spans, F.size(tokens)), join_gap), ""
        )

    word_pattern = F.lit(f"{SPACE}*+{NON_SPACE}++{SPACE}*+")
    return spans.let(F.regexp_extract_all(text, word_pattern, 0), join_remaining)
