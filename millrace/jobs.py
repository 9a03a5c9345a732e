"""Registry of the jobs that can be run from the command line."""

from millrace.plans.forecast import (
    boosted,
    comparison,
    linear,
    matrix,
    recurrent,
    replay,
    windows,
)
from millrace.plans.images import (
    augmentation,
    classification,
    codes,
    datasets,
    label_audit,
    saved_models,
    stored_networks,
)
from millrace.plans.retail import (
    audit,
    calendar_months,
    cleaning,
    dimensions,
    duplicates,
    ingest,
    levels,
    panel,
    refresh,
    store,
)
from millrace.plans.runs import curves
from millrace.plans.tables import classification as table_classification
from millrace.plans.tables import pivots
from millrace.plans.tables import scoring as table_scoring
from millrace.plans.translation import (
    corpora,
    dataset,
    scoring,
    stored_translator,
    training,
)
from millrace.plans.words import sequences, tokens, vectors
from millrace.streaming import corpora as corpus_streams
from millrace.streaming import images as image_streams
from millrace.streaming import runs as run_streams
from millrace.streaming import sales as sales_streams

JOBS = (
    # Sales
    ingest.load_sales_files,
    ingest.load_mapped_sales_files,
    ingest.load_catalog_files,
    audit.retail_input_audit,
    audit.approx_grid_size,
    audit.approx_sales_quantiles,
    cleaning.clean_daily_sales,
    cleaning.slice_median_prices,
    dimensions.shop_city_codes,
    dimensions.category_type_codes,
    duplicates.duplicate_shop_candidates,
    levels.item_price_levels,
    levels.shop_revenue_levels,
    calendar_months.monthly_sales_pivot,
    calendar_months.monthly_scaled_prices,
    calendar_months.calendar_totals_merge,
    panel.monthly_sales_grid,
    panel.base_panel,
    panel.target_lags,
    panel.panel_column_lags,
    panel.group_month_means,
    panel.lagged_mean_encodings,
    panel.price_trend,
    panel.revenue_trend,
    panel.sale_recency,
    panel.true_sale_recency,
    store.feature_panel_build,
    store.sorted_panel_store,
    store.read_panel,
    store.panel_type_narrowing,
    refresh.feature_panel_update,
    # Forecasts
    matrix.tree_training_matrix,
    linear.linear_sales_forecast,
    linear.saved_model_rescoring,
    linear.linear_rolling_backtest,
    replay.forecast_month_replay,
    replay.score_forecast_file,
    boosted.train_boosted_trees,
    boosted.score_with_saved_trees,
    boosted.saved_trees_scoring,
    boosted.boosting_learning_curve,
    boosted.boosted_sales_forecast,
    boosted.boosted_feature_importance,
    windows.sequence_dataset_build,
    windows.window_regressor_forecast,
    recurrent.lstm_sales_forecast,
    recurrent.rnn_sales_forecast,
    recurrent.recurrent_window_scoring,
    comparison.last_month_baseline_error,
    comparison.forecast_model_comparison,
    # User-supplied tables
    table_classification.classify_stored_table,
    table_classification.classify_with_saved_model,
    table_classification.feature_table_classification,
    table_classification.saved_classifier_scoring,
    table_classification.last_month_class_scores,
    table_scoring.score_stored_table,
    pivots.pivot_stored_table,
    pivots.table_period_pivot,
    # Training logs
    curves.learning_curves,
    curves.best_epoch_per_run,
    curves.early_stop_epochs,
    # Parallel corpora
    corpora.load_corpus_files,
    corpora.clean_sentence_pairs,
    corpora.aligned_corpora,
    corpora.first_aligned_pairs,
    corpora.approx_corpus_overlap,
    dataset.corpus_shape_profile,
    dataset.char_vocabularies,
    dataset.translation_dataset_build,
    dataset.one_hot_sequences,
    dataset.encode_new_sentences,
    stored_translator.greedy_translation,
    stored_translator.translator_sequence_loss,
    scoring.sentence_bleu_scores,
    scoring.translation_system_scores,
    training.translator_train_and_score,
    training.saved_translator_requests,
    # Words
    tokens.document_word_tokens,
    tokens.stop_word_removal,
    tokens.singular_word_forms,
    tokens.word_vocabulary,
    tokens.spelling_corrections,
    tokens.approx_top_words,
    sequences.word_sequence_dataset,
    vectors.embed_sentences,
    vectors.learn_word_vectors,
    # Images
    datasets.image_ingest,
    datasets.image_set_profile,
    datasets.image_tensor_encoding,
    datasets.image_random_split,
    augmentation.flip_images,
    augmentation.shift_images,
    augmentation.rotate_images,
    augmentation.augment_images,
    classification.colour_image_classification,
    classification.pixel_classifier_tuning,
    codes.principal_codes,
    codes.discriminant_codes,
    codes.unsupervised_code_probe,
    codes.supervised_code_probe,
    codes.code_probe_comparison,
    saved_models.classify_new_images,
    saved_models.saved_colour_classifier_scoring,
    saved_models.saved_coder_scoring,
    label_audit.suspect_image_labels,
    stored_networks.convnet_image_scoring,
    stored_networks.convnet_evaluation,
    stored_networks.autoencoder_image_coding,
    stored_networks.autoencoder_joint_loss,
    # Streaming
    sales_streams.stream_monthly_totals,
    sales_streams.stream_shop_revenue,
    sales_streams.stream_pair_sale_state,
    corpus_streams.stream_corpus_alignment,
    run_streams.stream_training_monitor,
    image_streams.stream_image_scoring,
    image_streams.stream_image_classification,
)
