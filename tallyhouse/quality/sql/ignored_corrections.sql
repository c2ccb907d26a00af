-- uses: insert_if_absent
SELECT DISTINCT seq_no, kind, id, if(k.inserted, 'feed', 'stored') AS kept_from,
       concat_ws(',', if(o.player_id <> k.player_id, 'player_id', NULL),
                      if(o.txn_date <> k.txn_date, 'txn_date', NULL),
                      if(o.provider_id <> k.provider_id, 'provider_id', NULL),
                      if(o.amount <> k.amount, 'amount', NULL),
                      if(o.currency <> k.currency, 'currency', NULL),
                      if(kind = 'bet' AND o.game_id <> k.game_id, 'game_id', NULL)) AS changed,
       k.amount AS kept_amount, o.amount AS offered_amount
FROM complete_transactions o JOIN insert_if_absent k USING (kind, id)
WHERE changed <> ''
