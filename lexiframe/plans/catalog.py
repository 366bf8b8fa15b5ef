"""Catalogue of the queries by name, for the command line and for tests."""

from lexiframe.plans import (cedict, dumps, entries, namespaces, operator_queries,
                             revision_checks, wiki_reports)
from lexiframe.streaming import jobs as streams

QUERIES = {
    "current_pages_snapshot": wiki_reports.current_pages_snapshot,
    "wiki_page_headings": wiki_reports.wiki_page_headings,
    "wiki_template_instances": wiki_reports.wiki_template_instances,
    "heading_counts_by_edition": wiki_reports.heading_counts_by_edition,
    "heading_page_counts": wiki_reports.heading_page_counts,
    "heading_level_summary": wiki_reports.heading_level_summary,
    "heading_counts_version_delta": wiki_reports.heading_counts_version_delta,
    "template_counts_by_edition": wiki_reports.template_counts_by_edition,
    "template_page_counts": wiki_reports.template_page_counts,
    "template_top_arguments": wiki_reports.template_top_arguments,
    "distinct_headings_approx": wiki_reports.distinct_headings_approx,
    "distinct_templates_approx": wiki_reports.distinct_templates_approx,
    "heading_heavy_hitters_approx": wiki_reports.heading_heavy_hitters_approx,
    "page_size_quantiles_approx": wiki_reports.page_size_quantiles_approx,
    "page_size_stats": wiki_reports.page_size_stats,
    "text_extract_all": wiki_reports.text_extract_all,
    "wiki_section_extract": wiki_reports.wiki_section_extract,
    "page_changes_between_versions": wiki_reports.page_changes_between_versions,
    "revision_dedup": revision_checks.revision_dedup,
    "late_revisions": revision_checks.late_revisions,
    "dump_byte_check": revision_checks.dump_byte_check,
    "dump_sha1_check": revision_checks.dump_sha1_check,
    "dump_version_select": revision_checks.dump_version_select,
    "dump_delivery_report": revision_checks.dump_delivery_report,
    "ns_title_mismatch": namespaces.ns_title_mismatch,
    "namespace_page_counts": namespaces.namespace_page_counts,
    "namespace_leak_audit": namespaces.namespace_leak_audit,
    "wiki_clean_snapshot": entries.wiki_clean_snapshot,
    "pos_tag_counts": entries.pos_tag_counts,
    "pos_heading_counts": entries.pos_heading_counts,
    "entry_quality_report": entries.entry_quality_report,
    "pages_without_entries": entries.pages_without_entries,
    "duplicate_token_tag_entries": entries.duplicate_token_tag_entries,
    "unmapped_pos_headings": entries.unmapped_pos_headings,
    "unmapped_section_headings": entries.unmapped_section_headings,
    "ipa_index": entries.ipa_index,
    "sense_index": entries.sense_index,
    "example_index": entries.example_index,
    "section_group_counts": entries.section_group_counts,
    "sense_loss_audit": entries.sense_loss_audit,
    "entries_version_diff": entries.entries_version_diff,
    "cedict_clean_job": cedict.cedict_clean_job,
    "cedict_clean_backfill": cedict.cedict_clean_backfill,
    "cedict_quarantine": cedict.cedict_quarantine,
    "cedict_release_stats": cedict.cedict_release_stats,
    "cedict_dedup": cedict.cedict_dedup,
    "cedict_headword_readings": cedict.cedict_headword_readings,
    "cedict_gloss_index": cedict.cedict_gloss_index,
    "cedict_pinyin_search_keys": cedict.cedict_pinyin_search_keys,
    "cedict_learner_entries_job": cedict.cedict_learner_entries_job,
    "cedict_release_diff": cedict.cedict_release_diff,
    "cedict_zhwiki_coverage": cedict.cedict_zhwiki_coverage,
    "wiki_dump_ingest": dumps.wiki_dump_ingest,
    "wiki_dump_quarantine": dumps.wiki_dump_quarantine,
    "wiki_clean_job": dumps.wiki_clean_job,
    "wiki_clean_backfill": dumps.wiki_clean_backfill,
    "wiki_heading_report_job": dumps.wiki_heading_report_job,
    "wiki_template_report_job": dumps.wiki_template_report_job,
    "heading_report_backfill": dumps.heading_report_backfill,
    "template_report_backfill": dumps.template_report_backfill,
    "dump_file_inventory": dumps.dump_file_inventory,
    "dawiki_template_sections": dumps.dawiki_template_sections,
    "simplewiktionary_redirect_targets": dumps.simplewiktionary_redirect_targets,
    "wiki_heading_outline": wiki_reports.wiki_heading_outline,
    "ipa_transcriptions": wiki_reports.ipa_transcriptions,
    "heading_nesting_counts": wiki_reports.heading_nesting_counts,
    "dawiki_entries_snapshot": entries.dawiki_entries_snapshot,
    "cedict_entries_upsert": cedict.cedict_entries_upsert,
    "wiki_entries_upsert": entries.wiki_entries_upsert,
    "definitions_union": entries.definitions_union,
    "cedict_wiki_links": entries.cedict_wiki_links,
    "wiki_readable_entries_job": entries.wiki_readable_entries_job,
    "graded_examples_job": entries.graded_examples_job,
    "wiki_word_relations_job": dumps.wiki_word_relations_job,
    "wiki_editions_clean_job": dumps.wiki_editions_clean_job,
    "wiki_template_tree": wiki_reports.wiki_template_tree,
    "headword_spelling_neighbours": dumps.headword_spelling_neighbours,
    "zhwiki_text_words": cedict.zhwiki_text_words,
    "page_link_rank": dumps.page_link_rank,
    "sense_ranked_search": entries.sense_ranked_search,
    "dictionary_publish_job": dumps.dictionary_publish_job,
    "wiki_entries_history": entries.wiki_entries_history,
    "reverted_revisions": revision_checks.reverted_revisions,
    "heading_counts_stream": streams.heading_counts_stream,
    "template_counts_stream": streams.template_counts_stream,
    "wiki_clean_stream": streams.wiki_clean_stream,
    "revision_dedup_stream": streams.revision_dedup_stream,
    "cedict_clean_stream": streams.cedict_clean_stream,
    "wiki_dump_scan": operator_queries.wiki_dump_scan,
    "dictionary_line_scan": operator_queries.dictionary_line_scan,
    "entries_json_sink": operator_queries.entries_json_sink,
    "report_csv_sink": operator_queries.report_csv_sink,
    "wiki_page_project": operator_queries.wiki_page_project,
    "wiki_content_pages": operator_queries.wiki_content_pages,
    "dictionary_drop_comments": operator_queries.dictionary_drop_comments,
    "wiki_headings": operator_queries.wiki_headings,
    "wiki_section": operator_queries.wiki_section,
    "wiki_sections_wide": operator_queries.wiki_sections_wide,
    "wiki_templates": operator_queries.wiki_templates,
    "wiki_pos_split": operator_queries.wiki_pos_split,
    "wiki_pos_tag": operator_queries.wiki_pos_tag,
    "wiki_ipa": operator_queries.wiki_ipa,
    "wiki_senses": operator_queries.wiki_senses,
    "wiki_examples": operator_queries.wiki_examples,
    "wiki_section_groups": operator_queries.wiki_section_groups,
    "cedict_fields": operator_queries.cedict_fields,
    "cedict_glosses": operator_queries.cedict_glosses,
    "wiki_heading_counts": operator_queries.wiki_heading_counts,
    "wiki_template_counts": operator_queries.wiki_template_counts,
    "wiki_clean": operator_queries.wiki_clean,
    "cedict_clean": operator_queries.cedict_clean,
    "wiki_heading_report": operator_queries.wiki_heading_report,
    "wiki_template_report": operator_queries.wiki_template_report,
}
