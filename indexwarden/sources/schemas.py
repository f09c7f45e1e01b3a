"""Declared schemas of the input tables."""

SCHEMAS = {
    "import_runs": """
        id bigint, start_time timestamp_ntz, end_time timestamp_ntz,
        total_securities decimal(12,0), done_securities decimal(12,0), no_of_cas decimal(12,0),
        import_after timestamp_ntz, status string
    """,
    "index_variations": """
        variation_id bigint, masterdata_id bigint, client_id bigint, client_name string
    """,
    "index_timespans": """
        timespan_id bigint, variation_id bigint, config_id bigint, valid_from date, type string
    """,
    "timespan_members": """
        timespan_id bigint, config_id bigint, security_id bigint, listing_id bigint,
        fraction double, stock_exchange_id bigint, currency string
    """,
    "listings": """
        listing_id bigint, security_id bigint, security_type string, issuer_id bigint
    """,
    "config_listings": """
        config_id bigint, listing_id bigint, price_type string, provider_query_id bigint,
        listing_currency_override string
    """,
    "master_attributes": """
        entity_id bigint, entity_type string, name string, provider_query_id bigint,
        string_value string, int_value int, bool_value int, currency string,
        stock_exchange_id bigint, valid_from date, valid_to date
    """,
    "provider_actions": """
        provider_event_id bigint, provider_id bigint, isin string, status_id bigint,
        last_updated_at timestamp_ntz
    """,
    "booked_actions": """
        action_id bigint, security_id bigint, provider_action_id bigint, action_name string,
        effective_date date,
        dividend struct<
            gross_distribution_rate: string, non_taxable_amount: string, pid: string,
            non_pid: string, currency: string
        >,
        successor_id bigint, booked_at timestamp_ntz
    """,
    "sector_facts": """
        isin string, econ_num int, econ_name string, fact_date date
    """,
    "drop_files": """
        file_path string, modified_at timestamp_ntz, content string
    """,
    "static_data": """
        kind string, calendar_id bigint, holiday date, stock_exchange_id bigint, mic string,
        valid_from date, valid_to date, currency_from string, currency_to string, factor double
    """,
}
