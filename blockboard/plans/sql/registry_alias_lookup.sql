SELECT b.builder_pubkey, b.description, a.v
FROM block_builders b LEFT JOIN builder_aliases a ON a.k = b.description
