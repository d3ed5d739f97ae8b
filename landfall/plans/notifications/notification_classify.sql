SELECT message_id, kind, deliveries FROM messages
