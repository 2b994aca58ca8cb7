SELECT reply_id, status, insight, recommendation FROM parsed_replies
