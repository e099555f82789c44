SELECT call_id, review_id, reply, reason FROM (${judged_replies}) WHERE reason IS NOT NULL
