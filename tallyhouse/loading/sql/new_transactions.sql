-- uses: first_versions, transactions
SELECT * FROM first_versions ANTI JOIN transactions USING (kind, id)
