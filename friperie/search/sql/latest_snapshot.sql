-- uses: latest_file_rows
SELECT row_id, brand_id, file_kind, snapshot_date, id, name, price_cents, sold FROM latest_file_rows
