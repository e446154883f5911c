"""Handwritten evaluation sentences, independent of the span model's training data generator. All PII is synthetic.

Spans are annotated as «kind:text».
"""

import re

SENTENCES_WITH_PII = """\
You can reach the front desk on «phone:(212) 555-0187» between nine and five.
If nobody answers, try my mobile, «phone:646-555-0142», or leave a message.
Fax «phone:2025550119» is no longer in service.
From abroad, dial «phone:+44 20 7946 0958» and ask for accounts.
Appelez-nous au «phone:01 99 00 12 34» avant midi.
Write to «email:maria.okafor@example.org» if the parcel has not arrived by Friday.
Bug reports go to «email:kai [at] example [dot] net», not to the list.
The maintainer («email:lee(at)example.com») has retired from the project.
The login came from «ip:203.0.113.45» shortly after midnight.
Our resolver listens on «ip:2001:0db8:85a3:0000:0000:8a2e:0370:7334» as well.
I paid with «card:4111 1111 1111 1111», which expires next spring.
The customer read out the card as «card:5500-0000-0000-0005» but it was declined.
Amex «card:3782 822463 10005» is on file for the hotel.
Please transfer the deposit to «iban:DE89 3704 0044 0532 0130 00» within ten days.
Rekeningnummer «iban:NL91ABNA0417164300» staat op de factuur.
Le virement part vers «iban:FR14 2004 1010 0505 0001 3M02 606» demain.
Refunds are sent to «iban:BE68 5390 0754 7034» only.
The form lists «ssn:078-05-1120» under taxpayer details.
Their social security number is «ssn:219 09 9999», according to the file.
We thank Prof. «person:Amara Lindqvist» for comments on an earlier draft.
Mrs «person:Whitcombe» asked for the meeting to be moved.
Hello, my name is «person:Tobias Renner» and I have a question about my bill.
Dear «person:Priya Natarajan», your order has shipped.
The minutes were taken by «person:Oliver Brandt» and approved unanimously.
They moved to «address:48 Harbour Road» after the flood.
Deliveries should go to «address:1200 North Maple Avenue», side entrance.
The office at «address:7 Mill Lane» closes in June.
Die Praxis liegt in der «address:Lindenstraße 14» im Erdgeschoss.
""".splitlines()

SENTENCES_WITHOUT_PII = """\
The constant e is about 2.718281828459045, and the golden ratio 1.6180339887498949.
Training ended at step 1250000 with a loss of 0.0312 and accuracy 0.9874.
weights = [0.25, 0.1250, 0.0625, 0.5625]
The event was logged at 1699999999123456 microseconds since the epoch.
By 1987 Fleet Street had lost most of its newspapers.
The New York Times reported on the United Nations General Assembly.
Scores by round: 72 68 71 70 69 74 66 73
Population grew from 1,204,332 in 1990 to 2,871,905 in 2020.
See RFC 7231 Section 6.5.4 and ISO 8601 for details.
The build 10.0.19045.3803 fixes CVE-2023-12345.
Order 4820019375 was shipped on 2021-03-14 at 09:26:53.
The summit lies at 46.5586, 7.8351, some 2970 metres up.
ISBN 978-0-306-40615-7 is the second edition.
Commit 9fceb02d0ae598e95dc970b74767f19372d61af8 reverts the change.
The years 1914-1918 and 1939-1945 are covered in Volume 2.
Flight BA 2490 leaves Terminal 5 at 14:35 from Gate 22.
The matrix has shape (1024, 768) and takes 3145728 bytes.
Licensed under the Apache License, Version 2.0.
Revenue was $4,500,000, up 12.5% on the 2018/19 season.
Follow @example for updates, or meet us @ 5 by the door.
A 64-bit counter overflows after 18446744073709551615 steps.
Mix 250 g of flour with 125 ml of milk and bake at 180 C for 35 minutes.
""".splitlines()


def unmarked(sentence):
    """Strip annotations from a sentence and return the plain text and its (start, end, kind) spans."""
    spans = []
    while match := re.search("«([a-z]+):(.*?)»", sentence):
        spans.append((match.start(), match.start() + len(match[2]), match[1]))
        sentence = sentence[: match.start()] + match[2] + sentence[match.end() :]
    return sentence, spans
