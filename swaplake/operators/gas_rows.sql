SELECT gas_used, hop_index, flow_source FROM facts
