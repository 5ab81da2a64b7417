SELECT source.* FROM accepted
