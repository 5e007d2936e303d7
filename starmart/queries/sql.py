"""DuckDB SQL fragments used to build the `..._SQL` statements.

The `..._CTES` constants and `..._ctes` functions provide CTEs for a WITH clause.
"""

MONTH_NAMES = (
    "['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',"
    " 'Outubro', 'Novembro', 'Dezembro']"
)


def round_to_cents(amount: str) -> str:
    """Round a double to two decimal places via its shortest string representation."""
    return f"try_cast(({amount})::VARCHAR AS DECIMAL(10,2))"


def total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(20,2)"


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Divide and round half away from zero, using integers as DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"(({term}) * 100)::HUGEINT" for term in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    scale_factor = f"{10**-scale:.{scale}f}"
    return f"try_cast(({unscaled})::DECIMAL(30,0) * {scale_factor} AS DECIMAL({precision},{scale}))"


def percent(numerator: str, denominator: str, precision: int = 27) -> str:
    return ratio(f"100 * ({numerator})", denominator, precision, 2)


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


# Silver data quality rules: rule name -> predicate that a cleaned row must satisfy.
SILVER_RULES = {
    "valid_data_venda": "data_venda IS NOT NULL",
    "valid_produto": "produto IS NOT NULL",
    "valid_categoria": "categoria IS NOT NULL",
    "valid_marca": "marca IS NOT NULL",
    "valid_quantidade": "quantidade IS NOT NULL",
    "quantidade_positiva": "quantidade > 0",
    "preco_valido": "preco_unitario >= 0",
    "custo_valido": "custo_unitario >= 0",
}
_FAILED_RULES = ", ".join(
    f"if({rule}, NULL, '{name}')" for name, rule in SILVER_RULES.items()
)


def sale_lines_ctes(bronze_table: str) -> str:
    """Build the CTEs that derive `silver` and `lines` from a bronze table.

    The `judged` CTE holds every cleaned row with its `raw` values and failed rules.
    """
    return f"""
cleaned AS (
    SELECT data_venda, trim(produto, ' ') AS produto, trim(categoria, ' ') AS categoria,
           trim(marca, ' ') AS marca, try_cast(trunc(b.quantidade) AS INT) AS quantidade,
           {round_to_cents("b.preco_unitario")} AS preco_unitario,
           {round_to_cents("b.custo_unitario")} AS custo_unitario,
           {round_to_cents("b.preco_unitario * b.quantidade")} AS receita,
           {round_to_cents("b.preco_unitario * b.quantidade - b.custo_unitario * b.quantidade")} AS lucro,
           string_split(cliente, ',')[2] || ' ' || string_split(cliente, ',')[1] AS nome_completo,
           string_split(localidade, ' - ')[1] AS pais,
           string_split(localidade, ' - ')[2] AS continente,
           ingested_timestamp, b AS raw,
           b.data_venda IS NULL OR b.quantidade IS NULL AS filtered
    FROM {bronze_table} b
),
judged AS (
    SELECT * EXCLUDE broken,
           if(broken = [] AND receita + lucro IS NULL, ['amounts_fit'], broken) AS broken
    FROM (SELECT *, list_filter([{_FAILED_RULES}], lambda r: r IS NOT NULL) AS broken FROM cleaned)
),
silver AS (SELECT * EXCLUDE (raw, filtered, broken) FROM judged WHERE broken = []),
lines AS (
    SELECT *, year(data_venda)::INT AS ano, month(data_venda)::INT AS mes,
           {MONTH_NAMES}[month(data_venda)] AS nome_mes,
           md5(data_venda::VARCHAR) AS sk_data,
           md5(produto || '|' || categoria || '|' || marca) AS sk_produto,
           md5(nome_completo) AS sk_cliente,
           md5(pais || '|' || continente) AS sk_localidade,
           if(receita > 0, {percent("lucro", "receita", 5)}, 0)::DECIMAL(5,2) AS margem_percentual
    FROM (
        SELECT * REPLACE (trim(nome_completo, ' ') AS nome_completo, trim(pais, ' ') AS pais,
                          trim(continente, ' ') AS continente)
        FROM silver
    )
),
named AS (FROM lines WHERE sk_cliente IS NOT NULL),
located AS (FROM lines WHERE sk_localidade IS NOT NULL)"""


def _fields(line: str) -> str:
    raw = f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return f"""list_transform({raw}, lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def field(header: str) -> str:
    """Look up a field of a `records` row by header name, treating an empty string as NULL."""
    return f"nullif(fields[list_position(headers, '{header}')], '')"


def date_field(header: str) -> str:
    return _cast_if_matches(field(header), r"\d{4}-\d\d-\d\d", "DATE")


def number_field(header: str) -> str:
    return _cast_if_matches(field(header), r"-?\d+(\.\d+)?", "DOUBLE")


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {data_type}), NULL)"


_RECORDS_CTES = f"""
files AS (SELECT file_id, {_fields("ltrim(header_text, chr(65279))")} AS headers FROM erp_files),
records AS MATERIALIZED (
    SELECT file_id, line_no, record_text, headers, {_fields("record_text")} AS fields
    FROM erp_records JOIN files USING (file_id)
    WHERE trim(record_text, ' ') <> ''
)"""

TYPED_FIELDS = f"""
    SELECT {date_field("Data da Venda")} AS data_venda, {field("Produto")} AS produto,
           {field("Categoria")} AS categoria, {number_field("PrecoUnitario")} AS preco_unitario,
           {number_field("Custo Unitário")} AS custo_unitario, {field("Marca")} AS marca,
           {number_field("Qtd. Vendida")} AS quantidade, {field("Nome Cliente")} AS cliente,
           {field("Localidade")} AS localidade"""

EXPORTS_CTES = f"{_RECORDS_CTES},\nwaiting AS ({TYPED_FIELDS} FROM records)"

LINES_CTES = sale_lines_ctes("bronze_vendas")

# Union of ingested and pending sale lines. Pending lines have a null ingestion timestamp.
ALL_LINES_CTES = f"""{EXPORTS_CTES},
all_bronze AS (FROM bronze_vendas UNION ALL BY NAME FROM waiting),
{sale_lines_ctes("all_bronze")}"""
IS_NEW = "ingested_timestamp IS NULL"

FACT_COLUMNS = """sk_data, sk_produto, sk_cliente, sk_localidade, quantidade, preco_unitario,
       custo_unitario, receita, lucro, margem_percentual, mes, nome_mes"""

# One row per sale line and dimension, with the surrogate key and the natural key (`member`).
KEY_USAGE_CTES = f"""
key_uses AS (
    SELECT unnest([
        {{'table_name': 'dim_cliente', 'key': sk_cliente, 'member': [nome_completo]}},
        {{'table_name': 'dim_produto', 'key': sk_produto, 'member': [produto, categoria, marca]}},
        {{'table_name': 'dim_localidade', 'key': sk_localidade, 'member': [pais, continente]}},
        {{'table_name': 'dim_tempo', 'key': sk_data, 'member': [data_venda::VARCHAR]}}
    ], max_depth := 2), {IS_NEW} AS is_new, receita
    FROM lines
)"""

LATEST_SALE = "(SELECT max(data_venda) FROM lines)"

FEATURES_CTES = f"""
monthly_stats AS (
    SELECT sk_cliente, avg(n) AS avg_purchases_per_month,
           coalesce(stddev_samp(n), 0) AS std_purchases_per_month,
           min(nome_completo) AS nome_completo
    FROM (SELECT sk_cliente, nome_completo, mes, count(*) AS n FROM named GROUP BY ALL)
    GROUP BY ALL
),
purchase_stats AS (
    SELECT sk_cliente, count(*) AS total_purchases, {total("receita")} AS total_revenue,
           sum(quantidade)::BIGINT AS total_quantity,
           {ratio("sum(receita)", "count(*)", 14, 6)} AS avg_ticket,
           count(DISTINCT sk_produto) AS unique_products, unique_products AS unique_products_count,
           max(data_venda) AS last_purchase_date, min(data_venda) AS first_purchase_date,
           coalesce({ratio("sum(margem_percentual)", "count(margem_percentual)", 9, 6)}, 0)
               ::DECIMAL(9,6) AS avg_margin,
           {total("lucro")} AS total_profit,
           ({LATEST_SALE} - last_purchase_date)::INT AS recency_days,
           (last_purchase_date - first_purchase_date)::INT AS customer_lifetime_days,
           total_purchases / if(customer_lifetime_days = 0, 1, customer_lifetime_days / 30)
               AS avg_monthly_purchases,
           unique_products / total_purchases AS category_diversity,
           unique_products AS n_categories_visited
    FROM named GROUP BY sk_cliente
),
features AS (FROM purchase_stats JOIN monthly_stats USING (sk_cliente))"""

LABEL = "(total_purchases > 1 AND recency_days < 60)::INT"
